"""Begin/end matching on a stack, expressed with window functions.

A track is a sequence of tokens: a begin pushes, an end pops the innermost open item, and an
end that finds the stack empty is dropped. With ``s`` the running sum of +1/-1 and ``m`` its
running minimum, the stack height after a token is ``s - least(0, m)``; an end is dropped
exactly when the height before it is 0. A begin at depth ``d`` is closed by the next accepted
end that pops back to height ``d``; begins and ends of one level strictly alternate, so the
closing end is simply the next end token of the same ``(track, level)``. The parent of a begin at
depth ``d`` is the latest begin at level ``d - 1`` before it.

All three steps run in one shuffle: the input is partitioned by the track keys once, and the
per-level windows and the final per-item aggregate use keys that extend the track keys, so
Spark reuses the partitioning. Memory per task is bounded by the sort spill, not by track size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def match_stack(tokens: DataFrame, keys: list[str], order: list[str], item: str = "item",
                close_cols: list[str] | None = None,
                carry_cols: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Pair begin and end tokens per track.

    ``tokens`` holds the ``keys`` columns, the ``order`` columns (total order within a track),
    ``delta`` (+1 begin, -1 end), ``item`` (id of the item a begin opens; any value on ends) and
    the ``close_cols`` carried by end tokens (for example the end time). ``carry_cols`` are
    payload columns of begin tokens copied to the output, so no join back to the input is needed.

    Returns ``(items, dropped)``: ``items`` has one row per begin with ``keys``, ``item``,
    ``depth`` (open items when it began), ``parent_item`` (innermost open item then, else null)
    and ``close_<col>`` for each close column (null when never closed); ``dropped`` holds the
    end tokens that found nothing open.
    """
    close_cols = close_cols or []
    carry_cols = carry_cols or []
    by_track = Window.partitionBy(*keys).orderBy(*order)
    running = by_track.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = by_track.rowsBetween(Window.unboundedPreceding, -1)

    t = (tokens
         .withColumn("_s", F.sum("delta").over(running))
         .withColumn("_m", F.min("_s").over(running))
         .withColumn("_mprev", F.min("_s").over(before)))
    base_prev = F.least(F.lit(0), F.coalesce(F.col("_mprev"), F.lit(0)))
    height_before = (F.col("_s") - F.col("delta")) - base_prev
    height_after = F.col("_s") - F.least(F.lit(0), F.col("_m"))
    t = (t.withColumn("_hb", height_before)
         .withColumn("_ha", height_after)
         .withColumn("_dropped", (F.col("delta") < 0) & (F.col("_hb") == 0)))

    dropped = t.filter(F.col("_dropped")).drop("_s", "_m", "_mprev", "_hb", "_ha", "_dropped")

    # Each begin appears at its own level (to be closed) and as a lookup at level - 1 (to find
    # its parent); each accepted end appears at the level it pops back to.
    role = F.explode(
        F.when(F.col("delta") > 0,
               F.array(F.struct(F.col("_hb").alias("level"), F.lit("b").alias("role")),
                       F.struct((F.col("_hb") - 1).alias("level"), F.lit("q").alias("role"))))
        .otherwise(F.array(F.struct(F.col("_ha").alias("level"), F.lit("e").alias("role")))))
    close_struct = F.struct(*[F.col(c).alias(c) for c in close_cols]) if close_cols else F.lit(True)
    r = (t.filter(~F.col("_dropped"))
         .select(*keys, *order, item, "_hb", close_struct.alias("_close"), *carry_cols, role.alias("_r"))
         .select("*", F.col("_r.level").alias("_level"), F.col("_r.role").alias("_role"))
         .filter(F.col("_level") >= 0))

    per_level = Window.partitionBy(*keys, "_level")
    asc = per_level.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    desc = per_level.orderBy(*[F.col(c).desc() for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    r = (r.withColumn("_parent", F.when(F.col("_role") == "q", F.last(
            F.when(F.col("_role") == "b", F.col(item)), ignorenulls=True).over(asc)))
         .withColumn("_closed_by", F.when(F.col("_role") == "b", F.last(
            F.when(F.col("_role") == "e", F.col("_close")), ignorenulls=True).over(desc))))

    items = (r.filter(F.col("_role") != "e")
             .groupBy(*keys, item)
             .agg(F.max(F.when(F.col("_role") == "b", F.col("_hb"))).cast("int").alias("depth"),
                  F.max("_parent").alias("parent_item"),
                  F.max("_closed_by").alias("_closed_by"),
                  *[F.max(F.when(F.col("_role") == "b", F.col(c))).alias(c) for c in carry_cols]))
    items = items.select(*keys, item, "depth", "parent_item",
                         *[F.col("_closed_by")[c].alias(f"close_{c}") for c in close_cols], *carry_cols)
    return items, dropped


def _join_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` treating nulls as equal (a track key such as ``tid`` may be null)."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return left.join(right, cond, how).select(left["*"], *[right[c] for c in right.columns if c not in keys])



def match_stack_chunked(tokens: DataFrame, keys: list[str], order: list[str], item: str = "item",
                        close_cols: list[str] | None = None, carry_cols: list[str] | None = None,
                        chunk_ns: int = 60_000_000_000) -> tuple[DataFrame, DataFrame]:
    """:func:`match_stack` for tracks too large for one task: the same result, computed per
    ``(track, time chunk)``.

    The first ``order`` column is the token time; ``chunk = time div chunk_ns``. Every window
    runs per chunk, and what crosses chunk borders comes from small per-chunk summaries:

    * the running sum starts at the summed deltas of earlier chunks, and the running minimum
      takes the smallest absolute prefix of earlier chunks into account;
    * a begin whose closing end is not in its chunk takes the first end of its level in the
      nearest later chunk that has one, and a parent lookup with no begin earlier in the chunk
      takes the last begin of the level in the nearest earlier chunk that has one.

    Tokens are partitioned once by ``(track, chunk)``; the summaries have one row per chunk and
    level, so no task holds more than one chunk of one track.
    """
    close_cols = close_cols or []
    carry_cols = carry_cols or []
    t0 = order[0]
    ck = [*keys, "_chunk"]
    # Copies of a record give identical tokens, so de-duplicating here shares the one shuffle.
    tok = (tokens.withColumn("_chunk", F.floor(F.col(t0) / F.lit(chunk_ns)).cast("bigint"))
           .repartition(*[F.col(k) for k in ck]).dropDuplicates([*ck, *order]))

    # Running sums and minima, per chunk, then shifted by the chunks before.
    w_in = Window.partitionBy(*ck).orderBy(*order)
    t = (tok.withColumn("_ls", F.sum("delta").over(w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
         .withColumn("_lm", F.min("_ls").over(w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
         .withColumn("_lmp", F.min("_ls").over(w_in.rowsBetween(Window.unboundedPreceding, -1))))
    summary = tok.select(*ck, *order, "delta").withColumn(
        "_ls", F.sum("delta").over(w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow))) \
        .groupBy(*ck).agg(F.sum("delta").alias("_tot"), F.min("_ls").alias("_cmin"))
    w_ch = Window.partitionBy(*keys).orderBy("_chunk")
    before = w_ch.rowsBetween(Window.unboundedPreceding, -1)
    summary = (summary.withColumn("_off", F.coalesce(F.sum("_tot").over(before), F.lit(0)))
               .withColumn("_pmin", F.min(F.col("_off") + F.col("_cmin")).over(before))
               .select(*ck, "_off", "_pmin"))
    t = _join_keys(t, summary, ck, "inner")
    s = F.col("_off") + F.col("_ls")
    m = F.least(F.col("_pmin"), F.col("_off") + F.col("_lm"))
    mprev = F.least(F.col("_pmin"), F.col("_off") + F.col("_lmp"))
    t = (t.withColumn("_s", s).withColumn("_m", m).withColumn("_mprev", mprev))
    base_prev = F.least(F.lit(0), F.coalesce(F.col("_mprev"), F.lit(0)))
    t = (t.withColumn("_hb", (F.col("_s") - F.col("delta")) - base_prev)
         .withColumn("_ha", F.col("_s") - F.least(F.lit(0), F.col("_m")))
         .withColumn("_dropped", (F.col("delta") < 0) & (F.col("_hb") == 0)))
    dropped = t.filter(F.col("_dropped")).drop("_ls", "_lm", "_lmp", "_off", "_pmin", "_s", "_m", "_mprev",
                                                "_hb", "_ha", "_dropped", "_chunk")

    role = F.explode(
        F.when(F.col("delta") > 0,
               F.array(F.struct(F.col("_hb").alias("level"), F.lit("b").alias("role")),
                       F.struct((F.col("_hb") - 1).alias("level"), F.lit("q").alias("role"))))
        .otherwise(F.array(F.struct(F.col("_ha").alias("level"), F.lit("e").alias("role")))))
    close_struct = F.struct(*[F.col(c).alias(c) for c in close_cols]) if close_cols else F.lit(True)
    r = (t.filter(~F.col("_dropped"))
         .select(*ck, *order, item, "_hb", close_struct.alias("_close"), *carry_cols, role.alias("_r"))
         .select("*", F.col("_r.level").alias("_level"), F.col("_r.role").alias("_role"))
         .filter(F.col("_level") >= 0))

    lk = [*keys, "_level"]
    per_level = Window.partitionBy(*lk, "_chunk")
    asc = per_level.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    desc = per_level.orderBy(*[F.col(c).desc() for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    begin_item = F.when(F.col("_role") == "b", F.col(item))
    end_close = F.when(F.col("_role") == "e", F.col("_close"))
    r = (r.withColumn("_parent", F.when(F.col("_role") == "q", F.last(begin_item, ignorenulls=True).over(asc)))
         .withColumn("_closed_by", F.when(F.col("_role") == "b", F.last(end_close, ignorenulls=True).over(desc))))

    # Per level and chunk: its last begin and its first end, carried to the neighbouring chunks.
    pos = F.struct(*order)
    edges = (r.groupBy(*lk, "_chunk").agg(
        F.max_by(begin_item, F.when(F.col("_role") == "b", pos)).alias("_last_b"),
        F.min_by(end_close, F.when(F.col("_role") == "e", pos)).alias("_first_e")))
    wl = Window.partitionBy(*lk).orderBy("_chunk")
    edges = (edges.withColumn("_carry_b", F.last("_last_b", ignorenulls=True).over(
                 wl.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("_carry_e", F.last("_first_e", ignorenulls=True).over(
                 Window.partitionBy(*lk).orderBy(F.col("_chunk").desc()).rowsBetween(Window.unboundedPreceding, -1)))
             .select(*lk, "_chunk", "_carry_b", "_carry_e"))
    r = _join_keys(r, edges, [*lk, "_chunk"], "left")
    r = (r.withColumn("_parent", F.when(F.col("_role") == "q", F.coalesce("_parent", "_carry_b")))
         .withColumn("_closed_by", F.when(F.col("_role") == "b", F.coalesce("_closed_by", "_carry_e"))))

    items = (r.filter(F.col("_role") != "e")
             .groupBy(*keys, "_chunk", item)
             .agg(F.max(F.when(F.col("_role") == "b", F.col("_hb"))).cast("int").alias("depth"),
                  F.max("_parent").alias("parent_item"),
                  F.max("_closed_by").alias("_closed_by"),
                  *[F.max(F.when(F.col("_role") == "b", F.col(c))).alias(c) for c in carry_cols]))
    items = items.select(*keys, item, "depth", "parent_item",
                         *[F.col("_closed_by")[c].alias(f"close_{c}") for c in close_cols], *carry_cols)
    return items, dropped
