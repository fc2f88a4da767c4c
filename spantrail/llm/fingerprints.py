"""Document fingerprints that add up: a homomorphic multiset hash over paragraphs.

Each paragraph is hashed to a wide vector of small counters, and a document's fingerprint is the
sum of its paragraphs' vectors, every counter modulo a power of two. So the order of paragraphs
does not matter, and a paragraph is inserted or deleted by adding or subtracting its vector,
without reading the rest of the document.

The vector has two parts. The first holds ``DIGEST_LANES`` 32-bit words of the paragraph's SHA-256,
summed modulo 2^32: equal documents have equal sums, others practically never. The second profiles
what the paragraph says: its phrases (stretches of words up to a punctuation mark) are hashed, and
counter *i* counts the phrases whose hash has bit *i* set, modulo 2^14, four counters to a long.
Read as +1 and -1 for set and unset bits, two such profiles have an inner product that estimates how
many phrases their documents share, from which ``likeness`` follows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spantrail.llm.ordering import LOWEST, range_edges, range_of
from spantrail.llm.tables import read_table, shuffle_width

DIGEST_LANES = 8
LANE_BITS = 15            # 14 bits of a counter and one that catches its carry
LANES = 4                 # counters in a long: those of bits k, k + 15, k + 30 and k + 45 of a hash
COUNT = (1 << LANE_BITS - 1) - 1
ONES = sum(1 << i * LANE_BITS for i in range(LANES))
COUNTS = COUNT * ONES
PHRASE_END = r"(?<=\p{Punct})\s+"


def _sum(values: str, mask: int, lane) -> Column:
    """Sum ``lane(value)`` over an array column, keeping the bits of ``mask``."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, v: (total + lane(v)).bitwiseAND(F.lit(mask)))


def _once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` reads it or its fields.

    The optimizer copies a struct's fields to each place that reads them, costly ones too.
    """
    return F.transform(F.array(value), use)[0]


def add_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of column ``text`` as a struct ``name``: ``digest`` and ``profile``
    (arrays of long) and ``phrases`` (how many there are).

    Paragraphs are the text's lines. Null counts as the empty text, which is one empty paragraph.
    A column of that name is replaced.
    """
    paragraphs = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    spread = df.withColumn("_paragraphs", paragraphs)
    spread = spread.withColumn("_digests", F.transform("_paragraphs", lambda p: F.sha2(p, 256)))
    spread = spread.withColumn("_hashes", F.transform(
        F.flatten(F.transform("_paragraphs", lambda p: F.split(p, PHRASE_END))),
        lambda p: F.xxhash64(p)))
    digest = [_sum("_digests", 0xFFFFFFFF, lambda h, i=i: F.conv(F.substring(h, 8 * i + 1, 8), 16, 10).cast("long"))
              for i in range(DIGEST_LANES)]
    profile = [_sum("_hashes", COUNTS, lambda h, k=k: F.shiftrightunsigned(h, k).bitwiseAND(F.lit(ONES))) for k in range(LANE_BITS)]
    return spread.withColumn(name, F.struct(
        F.array(*digest).alias("digest"), F.array(*profile).alias("profile"),
        F.size("_hashes").cast("long").alias("phrases"))).drop("_paragraphs", "_digests", "_hashes")


def combine(left: Column, right: Column, sign: int = 1) -> Column:
    """Fingerprint of the paragraphs of both, or with ``sign`` -1 of ``left`` without ``right``'s."""
    def lanes(field: str, size: int, room: int) -> Column:
        # Room of one modulus in every counter keeps a difference from borrowing of its neighbour.
        return F.zip_with(left[field], right[field], lambda a, b: (
            a + (b if sign > 0 else F.lit(room) - b)).bitwiseAND(F.lit(size)))
    return F.struct(lanes("digest", 0xFFFFFFFF, 1 << 32).alias("digest"),
                    lanes("profile", COUNTS, (COUNT + 1) * ONES).alias("profile"),
                    (left["phrases"] + sign * right["phrases"]).alias("phrases"))


def _signs(f: Column) -> Column:
    """The profile read as sums of +1 and -1, one for each bit of the phrases' hashes."""
    half = (COUNT + 1) // 2
    return F.flatten(F.transform(f["profile"], lambda w: F.array(*(
        (F.pmod(2 * F.shiftright(w, k * LANE_BITS).bitwiseAND(F.lit(COUNT)) - f["phrases"] + half,
                F.lit(COUNT + 1)) - half).cast("double") for k in range(LANES)))))


def likeness(left: Column, right: Column) -> Column:
    """Share of phrases two fingerprints have in common, from 0 to 1, estimated to about 0.1.

    Equal fingerprints give 1. Phrases count as often as they occur; a document of one phrase is
    either alike or not.
    """
    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda t, v: t + v)

    def compare(signs: Column) -> Column:
        both = total(F.zip_with(signs["a"], signs["b"], lambda x, y: x * y))
        size = total(F.zip_with(signs["a"], signs["b"], lambda x, y: x * x + y * y))
        return F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(F.try_divide(2 * both, size), F.lit(1.0))))

    return F.when(left["digest"] == right["digest"], 1.0).otherwise(
        _once(F.struct(_signs(left).alias("a"), _signs(right).alias("b")), compare))


def as_hex(f: Column) -> Column:
    """The whole fingerprint as lowercase hex digits."""
    return F.lower(F.concat(F.array_join(F.transform(f["digest"], lambda x: F.lpad(F.hex(x), 8, "0")), ""),
                            F.array_join(F.transform(f["profile"], lambda x: F.lpad(F.hex(x), 16, "0")), "")))


def with_next(df: DataFrame, key: str, columns: list[str], prepare=lambda df: df) -> DataFrame:
    """Add ``next_<column>``: the value in the following row by ``key``; the last row gets the first's.

    Rows are dealt once, by stretches of the key, and the first row of each stretch also goes to
    the stretch before. ``prepare`` adds columns after the rows have been dealt, so that they are
    not shuffled. Rows with equal keys follow each other in any order.
    """
    place = F.coalesce(F.col(key), F.lit(LOWEST))
    edges = range_edges(df, place)
    at = range_of(F.col("_place"), edges)
    previous = F.pmod(F.col("_range") - 1, F.lit(max(1, len(edges))))
    dealt = (df.withColumn("_place", place).withColumn("_range", at)
             .withColumn("_to", F.explode(F.when(
                 F.get(F.array(*map(F.lit, edges or [LOWEST])), F.col("_range")) == F.col("_place"),
                 F.array(F.struct(F.col("_range").alias("range"), F.lit(0).alias("extra")),
                         F.struct(previous.alias("range"), F.lit(1).alias("extra"))))
                 .otherwise(F.array(F.struct(F.col("_range").alias("range"), F.lit(0).alias("extra"))))))
             .withColumn("_extra", F.col("_to.extra")).withColumn("_range", F.col("_to.range")).drop("_to"))
    dealt = prepare(dealt.repartition(shuffle_width(df.sparkSession), "_range"))
    order = Window.partitionBy("_range").orderBy("_extra", "_place")
    return (dealt.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
            .where("_extra = 0").drop("_range", "_extra", "_place"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy, and compare it with that copy and its neighbour.

    The edited copy's second half is replaced by as much of the start of the next document (by
    ``doc_id``; the first follows the last). A null text is empty. The edit shows what the
    fingerprint is for: a document shares about half its phrases with its edited copy, and next to
    none with its neighbour.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(docs, "doc_id", ["text", "f"], lambda df: add_fingerprint(df, "text", "f"))
    half = F.expr("n_chars div 2").cast("int")
    edited = (paired.withColumn("n_chars", F.length("text").cast("long"))
              .withColumn("edited", F.concat(F.substring(F.col("text"), F.lit(1), F.col("n_chars").cast("int") - half),
                                             F.substring(F.col("next_text"), F.lit(1), half))))
    compared = add_fingerprint(edited, "edited", "g").withColumn("edit", _once(F.col("g"), lambda g: F.struct(
        as_hex(g).alias("fingerprint"), likeness(F.col("f"), g).alias("near"))))
    return compared.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_hex(F.col("f")).alias("fingerprint"), F.col("edit.fingerprint").alias("edited_fingerprint"),
        F.col("edit.near").alias("near_edited"), likeness(F.col("f"), F.col("next_f")).alias("near_next"))
