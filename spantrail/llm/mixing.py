"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a row of slots. Slot *i* goes to the source in whose share of the unit interval the
point ``frac(i / golden ratio)`` lies; such points are so even that any stretch of the schedule
holds the sources in their target proportions. The n-th slot of a source takes the n-th block of
that source's documents, which are shuffled and laid end to end; all blocks of all sources have the
same number of words, so the slots that a source is given decide how much of it the mix takes. A
source with more slots than blocks starts over, at most once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spantrail.llm.tables import join_counted, read_table, shuffle_width
from spantrail.session import materialize

GOLDEN = 0x9E3779B97F4A7C15          # the golden ratio's fraction, in 64 bits
BLOCK_WORDS = 128
MAX_PASSES = 2
WEIGHTS = (3, 1, 2)
SHARE = 1.5
STRIDE = 1 << 16
BINS = 1024


def count_words(text: Column) -> Column:
    """Words of a text: stretches without ASCII white space. Null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Words that each source is to give: ``source``, ``source_size`` and ``target``.

    Sources in code-point order, null last, take the weights in turn and divide ``share`` times all
    words. A source gives at most ``MAX_PASSES`` times its size; what it leaves is divided among
    the others by weight. The windows run over one row for each source.
    """
    per_source = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(rank, F.lit(len(weights))))
    everything = Window.partitionBy()
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    filled = (per_source.withColumn("weight", weight)
              .withColumn("most", F.col("source_size") * float(MAX_PASSES))
              .withColumn("room", F.col("most") / F.col("weight"))
              .withColumn("total", F.sum("source_size").over(everything) * share)
              # The level of each source, were all with less room than it full.
              .withColumn("full", F.sum("most").over(by_room) - F.col("most"))
              .withColumn("rest", F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("level", (F.col("total") - F.col("full")) / F.col("rest"))
              .withColumn("open", F.col("room") > F.col("level"))
              .withColumn("level", F.min_by(F.when(F.col("open"), F.col("level")),
                                            F.when(F.col("open"), F.col("room"))).over(everything)))
    target = F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
    return filled.select("source", "source_size", target.alias("target"))


def _running(df: DataFrame, group: list[str], stretch: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over a group's earlier rows, stretch by stretch, so that a group
    that holds most rows is spread over many tasks."""
    before = Window.partitionBy(*group).orderBy(stretch)
    starts = (df.groupBy(*group, stretch).agg(F.sum(value).alias("_in"))
              .withColumn("_before", F.sum("_in").over(before) - F.col("_in")).drop("_in"))
    within = Window.partitionBy(*group, stretch).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumn(name, F.sum(value).over(within) - value)
    same = [local[c].eqNullSafe(starts[c]) for c in [*group, stretch]]
    joined = local.join(starts, same)
    return joined.select(*(local[c] for c in df.columns), (local[name] + starts["_before"]).alias(name))


def schedule_point(position: Column) -> Column:
    """``frac(position / golden ratio)``. High and low digits are multiplied apart, which keeps the
    point exact to nine digits for positions up to 2**40."""
    low, high = GOLDEN / 2 ** 64, (GOLDEN << 20) % 2 ** 64 / 2 ** 64
    return (F.shiftright(position, 20) * high + position.bitwiseAND(F.lit((1 << 20) - 1)) * low) % 1.0


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Slots of the mix: ``position``, ``source`` and ``rank``, its place among the source's slots.

    A source with a target that no point hits gets one slot at the end.
    """
    spark = targets.sparkSession
    sources = targets.where("target >= 1").withColumn(
        "high", F.sum("target").over(Window.orderBy(F.col("source").asc_nulls_last())))
    total = sources.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    slots = max(1, round(total / block_words))
    shares = sources.select("source", ((F.col("high") - F.col("target")) / total).alias("low"), (F.col("high") / total).alias("high"))
    shares = shares.withColumn("bin", F.explode(F.sequence(F.floor(F.col("low") * BINS).cast("int"),
                                                           F.floor(F.col("high") * BINS).cast("int"))))
    points = (spark.range(slots).withColumnRenamed("id", "position")
              .withColumn("point", schedule_point(F.col("position")))
              .withColumn("bin", F.floor(F.col("point") * BINS).cast("int")))
    hit = join_counted(points, shares, "bin", "inner").where("point >= low and point < high").select("position", "source")
    hit = materialize(hit)
    missed = targets.where("target >= 1").join(
        hit.select(F.col("source").alias("hit")).distinct(), F.col("source").eqNullSafe(F.col("hit")), "left_anti")
    hit = hit.unionByName(missed.select(F.lit(slots).cast("long").alias("position"), "source"))
    return _running(hit.withColumn("stretch", F.expr(f"position div {STRIDE}")), ["source"], "stretch",
                    ["position"], F.lit(1), "rank").drop("stretch")


def mix_pieces(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, seed: int = 0,
               block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix over ``docs`` (``doc_id``, ``source``, ``size`` in words), piece by piece.

    Returns one row for each time that the mix takes of a document: the columns of ``docs``, ``row``
    (a number for each row of ``docs``), ``source_size``, ``target``, ``position`` of the slot that
    takes its first word, ``offset`` of that word in the slot, and ``words`` taken, which are fewer
    than ``size`` only where the source's last slot ends. A document that is left out has one row
    with a null position and no words. Repeated rows are laid out and taken one by one; an empty
    table gives no rows.
    """
    width = 4 * shuffle_width(docs.sparkSession)
    docs = materialize(docs.select("doc_id", "source", "size", F.monotonically_increasing_id().alias("row")))
    targets = materialize(source_targets(docs, weights, share))
    slots = materialize(schedule(targets, block_words))
    counts = slots.groupBy("source").agg(F.count("*").alias("slots"))
    sources = targets.join(counts, targets["source"].eqNullSafe(counts["source"]), "left").select(
        targets["source"].alias("of"), "source_size", "target",
        F.least(F.coalesce("slots", F.lit(0)) * block_words, F.col("source_size") * MAX_PASSES).alias("end"))
    order = F.xxhash64(F.lit(seed), F.coalesce("doc_id", F.lit(-1)))
    line = _running(docs.withColumn("order", order).withColumn("stretch", F.expr(f"shiftrightunsigned(order, 33) * {width} div 2147483648")),
                    ["source"], "stretch", ["order", "doc_id", "size", "row"], F.col("size"), "place").drop("order", "stretch")
    line = join_counted(line, sources, F.col("source").eqNullSafe(F.col("of")), "inner").drop("of")
    # Each pass over a source lays its documents once more.
    begin = F.col("place") + F.col("pass") * F.col("source_size")
    words = F.greatest(F.lit(0), F.least(F.col("size"), F.col("end") - F.col("begin")))
    laid = (line.withColumn("pass", F.explode(F.array(*map(F.lit, range(MAX_PASSES))))).withColumn("begin", begin)
            .withColumn("words", words.cast("long")).where("pass = 0 or words > 0")
            .withColumn("block", F.when(F.col("words") > 0, F.expr(f"begin div {block_words}"))))
    given = slots.select("position", F.col("source").alias("of"), "rank")
    return (laid.join(given, (F.col("block") == F.col("rank")) & F.col("source").eqNullSafe(F.col("of")), "left")
            .select("row", "doc_id", "source", "size", "source_size", "target", "position",
                    F.when(F.col("words") > 0, F.col("begin") % block_words).alias("offset"), "words"))


def mixed_document_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, repeats counted, with its source's target and
    the first slot of the mix that holds it (null: none)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", count_words(F.col("text")).alias("size"))
    return (mix_pieces(docs).groupBy("row", "doc_id", "size", "source_size", "target")
            .agg(F.sum("words").alias("taken"), F.min("position").alias("first_slot"))
            .select("doc_id", "size", "source_size", "target", "taken", "first_slot"))


def place_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, whole: ``document`` (all columns of ``docs``, which needs ``doc_id``,
    ``source`` and ``text``), and its place in the mix, ``position`` then ``offset``.

    Each comes once for every time that the mix takes its first word, so not at all, once or twice.
    Rows that share a ``doc_id`` come where the most taken of them does.
    """
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    places = (mix_pieces(sized, **options).where("words > 0").groupBy("doc_id", "row")
              .agg(F.array_sort(F.collect_list(F.struct("position", "offset"))).alias("places"))
              .groupBy(F.col("doc_id").alias("of")).agg(F.max(F.struct(F.size("places").alias("n"), "places"))["places"].alias("places")))
    whole = docs.select(F.struct(*docs.columns).alias("document"))
    return (whole.join(places, F.col("document.doc_id").eqNullSafe(F.col("of")))
            .select("document", F.inline("places")))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix with the columns of ``docs``; see ``place_documents``."""
    return place_documents(docs, **options).select("document.*")
