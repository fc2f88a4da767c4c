"""Reports over the slice table: rankings, name statistics, overlap checks, buckets, trees and
joins with thread states.

Each report function takes ``(spark, data_dir)``; the building blocks take DataFrames so they
can be reused on a stored slice table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spantrail.functions.text import glob, normalize_name
from spantrail.operators.aggregates import exact_percentiles
from spantrail.operators.intervals import (asof_backward, chunk_ns_for, chunked_running_sum, explode_bins,
                                           interval_join, lag_across_chunks, lead_across_chunks, merge_intervals,
                                           overlap_count, point_in_interval, spread_by_keys, spread_together)
from spantrail.operators.trees import with_self
from spantrail.plans.bounds import close_open, trace_bounds
from spantrail.plans.processes import process_lifetimes, slice_context
from spantrail.plans.sched import thread_states
from spantrail.plans.slices import TRACK, build_slices, distinct_events
from spantrail.session import materialize
from spantrail.sources.corpus import Corpus


def _slices(spark: SparkSession, data_dir: str) -> tuple[Corpus, DataFrame]:
    c = Corpus(spark, data_dir)
    return c, build_slices(c.trace_events)[0]


# Rankings and statistics -------------------------------------------------------------------

def top_longest(slices: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` longest closed slices per thread (ties: earlier, then smaller slice_seq). For
    large inputs (``spantrail.topk.chunkSeconds`` or the size rule) the top ``k`` of each time
    chunk of a thread are kept first, so the final ranking per thread sees at most ``k`` rows
    per chunk."""
    order = [F.col("dur").desc(), "ts", "slice_seq"]
    closed = slices.filter(F.col("dur") >= 0)
    chunk_ns = chunk_ns_for(slices, "spantrail.topk.chunkSeconds")
    if chunk_ns:
        ck = [*TRACK, "_chunk"]
        closed = closed.withColumn("_chunk", F.floor(F.col("ts") / F.lit(chunk_ns)).cast("bigint")).repartition(*ck)
        closed = (closed.withColumn("_r", F.row_number().over(Window.partitionBy(*ck).orderBy(*order)))
                  .filter(F.col("_r") <= k).drop("_r", "_chunk"))
    w = Window.partitionBy(*TRACK).orderBy(*order)
    return (closed.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select(*TRACK, F.col("rank").cast("int"), "slice_seq", "name", "ts", "dur"))


def top_longest_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten longest closed slices of each thread."""
    return top_longest(_slices(spark, data_dir)[1])


# Glob patterns of the default slice-name report.
DEFAULT_NAME_PATTERNS = ["Choreographer#doFrame *", "binder*", "Lock contention*", "GC: *"]


def name_stats(slices: DataFrame, patterns: list[str]) -> DataFrame:
    """Duration statistics of closed slices per trace and matching glob pattern."""
    hits = F.array(*[F.when(glob(F.col("name"), p), F.lit(p)) for p in patterns])
    m = (slices.filter(F.col("dur") >= 0).select("trace_id", "dur", F.explode(hits).alias("pattern"))
         .filter(F.col("pattern").isNotNull()))
    return m.groupBy("trace_id", "pattern").agg(
        F.count(F.lit(1)).alias("count"), F.min("dur").alias("min_dur"), F.max("dur").alias("max_dur"),
        F.sum("dur").alias("total_dur"), F.avg("dur").alias("mean_dur"))


def slice_name_stats(spark: SparkSession, data_dir: str, patterns: list[str] | None = None) -> DataFrame:
    """Count, min, max, mean and total duration of slices matching name patterns."""
    return name_stats(_slices(spark, data_dir)[1], patterns or DEFAULT_NAME_PATTERNS)


def normalized_slice_names(spark: SparkSession, data_dir: str, min_len: int = 3) -> DataFrame:
    """Slices grouped by name with numbers and hex ids replaced."""
    s = _slices(spark, data_dir)[1].withColumn("norm", normalize_name("name", min_len))
    return s.groupBy("norm").agg(
        F.count(F.lit(1)).alias("n_slices"), F.countDistinct("trace_id").alias("n_traces"),
        F.coalesce(F.sum(F.when(F.col("dur") >= 0, F.col("dur"))), F.lit(0)).cast("bigint").alias("total_dur"))


def slice_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact p50/p90/p99 slice durations per normalized name and device across the corpus."""
    c, s = _slices(spark, data_dir)
    s = (s.filter(F.col("dur") >= 0).withColumn("norm", normalize_name("name", 3))
         .join(c.traces.select("trace_id", "device"), "trace_id", "left"))
    keys = ["device", "norm"]
    pct = exact_percentiles(s, keys, "dur", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    stats = s.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max("dur").alias("max_dur"),
                                 F.countDistinct("trace_id").alias("n_traces"))
    cond = [pct[k].eqNullSafe(stats[k]) for k in keys]
    out = stats.join(pct, reduce(lambda a, b: a & b, cond))
    return out.select(stats["device"], stats["norm"], "n", "p50", "p90", "p99", "max_dur", "n_traces")


def approx_slice_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate duration quantiles per normalized name in one pass with mergeable sketches.

    ``percentile_approx`` with accuracy ``A`` returns values of the group whose rank is within
    ``n / A`` of the exact rank.
    """
    s = _slices(spark, data_dir)[1].filter(F.col("dur") >= 0).withColumn("norm", normalize_name("name", 3))
    g = s.groupBy("norm").agg(F.count(F.lit(1)).alias("n"),
                              F.percentile_approx("dur", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return g.select("norm", "n", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"),
                    F.col("_q")[2].alias("q99"))


# Overlaps, merges and buckets --------------------------------------------------------------

def overlap_check(slices: DataFrame) -> DataFrame:
    """Per track: whether a top-level slice starts before the largest end of earlier ones (an
    open slice never ends). For large inputs (``spantrail.overlap.chunkSeconds`` or the size
    rule) the largest earlier end is taken per time chunk plus the largest of earlier chunks."""
    top = slices.filter(F.col("depth") == 0).withColumn(
        "_end", F.when(F.col("dur") >= 0, F.col("ts") + F.col("dur")).otherwise(F.lit(2 ** 62)))
    chunk_ns = chunk_ns_for(slices, "spantrail.overlap.chunkSeconds")
    if chunk_ns:
        ck = [*TRACK, "_chunk"]
        top = top.withColumn("_chunk", F.floor(F.col("ts") / F.lit(chunk_ns)).cast("bigint")).repartition(*ck)
        w = Window.partitionBy(*ck).orderBy("ts", "slice_seq").rowsBetween(Window.unboundedPreceding, -1)
        top = top.withColumn("_lprev", F.max("_end").over(w))
        mx = top.groupBy(*ck).agg(F.max("_end").alias("_cmax"))
        wc = Window.partitionBy(*TRACK).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
        carry = mx.select(*[F.col(k).alias(f"_c_{k}") for k in ck], F.max("_cmax").over(wc).alias("_kprev"))
        cond = [top[k].eqNullSafe(carry[f"_c_{k}"]) for k in ck]
        top = top.join(carry, cond, "left")
        prev_end = F.greatest(F.col("_lprev"), F.col("_kprev"))
    else:
        w = Window.partitionBy(*TRACK).orderBy("ts", "slice_seq").rowsBetween(Window.unboundedPreceding, -1)
        prev_end = F.max("_end").over(w)
    hit = F.coalesce(F.col("ts") < prev_end, F.lit(False))
    return top.withColumn("_hit", hit.cast("int")).groupBy(*TRACK).agg(
        F.max("_hit").cast("boolean").alias("has_overlaps"), F.count(F.lit(1)).alias("n_slices"))


def slice_overlap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thread tracks whose top-level slices overlap each other."""
    return overlap_check(_slices(spark, data_dir)[1])


def slice_overlap_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open top-level slices of each name at every interval endpoint, per trace."""
    s = _slices(spark, data_dir)[1].filter(F.col("depth") == 0).select(
        "trace_id", "name", "ts", F.when(F.col("dur") >= 0, F.col("ts") + F.col("dur")).alias("end"))
    return overlap_count(s, ["trace_id", "name"])


def busy_interval_merge(spark: SparkSession, data_dir: str, epsilon: int = 1) -> DataFrame:
    """Busy periods per thread: top-level slices merged across gaps of at most ``epsilon`` ns."""
    s = (_slices(spark, data_dir)[1].filter((F.col("depth") == 0) & (F.col("dur") >= 0))
         .select(*TRACK, "ts", (F.col("ts") + F.col("dur")).alias("end"), "slice_seq"))
    m = merge_intervals(s, TRACK, epsilon=epsilon, order=["slice_seq"])
    return m.select(*TRACK, "ts", (F.col("end") - F.col("ts")).alias("dur"), F.col("n").alias("n_slices"))


def activity_time_buckets(spark: SparkSession, data_dir: str, quantum: int = 100_000_000) -> DataFrame:
    """Top-level slice time per thread and fixed time bucket from each trace's start."""
    c, s = _slices(spark, data_dir)
    bounds = trace_bounds(c)
    top = close_open(s.filter(F.col("depth") == 0), bounds).join(bounds.select("trace_id", "start_ts"), "trace_id")
    rel = top.select(*TRACK, "start_ts", (F.col("ts") - F.col("start_ts")).alias("a"),
                     (F.col("end") - F.col("start_ts")).alias("b"))
    # Zero-length slices land in the bucket of their start with no time, so they still count
    # as started there.
    parts = explode_bins(rel.filter(F.col("b") >= F.col("a")), "a", "b", quantum, "bucket")
    parts = parts.select(*TRACK, "start_ts", "bucket",
                         (F.least("b", (F.col("bucket") + 1) * quantum)
                          - F.greatest("a", F.col("bucket") * quantum)).alias("ns"),
                         (F.floor(F.col("a") / quantum) == F.col("bucket")).alias("_started"))
    g = parts.groupBy(*TRACK, "bucket", "start_ts").agg(
        F.sum("ns").alias("busy"), F.count(F.when(F.col("_started"), 1)).alias("n_started"))
    return g.filter(F.col("busy") > 0).select(
        *TRACK, "bucket", (F.col("start_ts") + F.col("bucket") * quantum).alias("ts"),
        F.col("busy").cast("bigint"), F.col("n_started").cast("bigint"))


def slice_downsample(spark: SparkSession, data_dir: str, step: int = 10_000_000) -> DataFrame:
    """Longest slice per track, depth and display bucket over each trace's bounds."""
    c, s = _slices(spark, data_dir)
    bounds = trace_bounds(c)
    s = close_open(s, bounds).join(bounds.select("trace_id", F.col("start_ts").alias("_ws"),
                                                  F.col("end_ts").alias("_we")), "trace_id")
    s = s.filter((F.col("end") > F.col("_ws")) & (F.col("ts") < F.col("_we")))
    s = s.withColumn("bucket", F.when(F.col("ts") < F.col("_ws"), F.lit(0)).otherwise(
        F.floor((F.col("ts") - F.col("_ws")) / step)).cast("bigint"))
    dur = F.col("end") - F.col("ts")
    best = F.struct(dur.alias("d"), (-F.col("ts")).alias("nts"), (-F.col("slice_seq")).alias("nseq"))
    g = s.groupBy(*TRACK, "depth", "bucket").agg(
        F.max_by(F.struct("slice_seq", "ts", "dur"), best).alias("_b"), F.count(F.lit(1)).alias("n_slices"))
    return g.select(*TRACK, "depth", "bucket", "_b.slice_seq", "_b.ts", "_b.dur", "n_slices")


# Trees -------------------------------------------------------------------------------------

def slice_tree(slices: DataFrame) -> DataFrame:
    return slices.select("trace_id", F.col("slice_seq").alias("id"), F.col("parent_seq").alias("parent_id"))


def slice_ancestor_pairs(slices: DataFrame) -> DataFrame:
    """Ancestor closure of slice trees, ``trace_id, id, ancestor, distance``, in one pass.

    On a stack-built track the ancestor of a slice at depth ``k`` is the latest slice that began
    at depth ``k`` before it (in ``(ts, slice_seq)`` order), which is what its parent links
    reach. Each slice asks one question per level above it, answered by a window per
    ``(track, level)``: one shuffle, no iteration, and output proportional to the result.
    """
    keys = ["trace_id", "pid", "tid"]
    rows = slices.select(*keys, "slice_seq", "ts", "depth", F.explode(F.concat(
        F.array(F.struct(F.col("depth").alias("level"), F.lit(True).alias("cand"))),
        F.when(F.col("depth") > 0, F.transform(F.sequence(F.lit(0), F.col("depth") - 1),
                                               lambda k: F.struct(k.alias("level"), F.lit(False).alias("cand"))))
        .otherwise(F.array().cast("array<struct<level:int,cand:boolean>>")))).alias("q"))
    rows = rows.filter(F.col("q.level") >= 0).select(*keys, "slice_seq", "ts", "depth", "q.level", "q.cand")
    w = Window.partitionBy(*keys, "level").orderBy("ts", "slice_seq").rowsBetween(Window.unboundedPreceding,
                                                                                 Window.currentRow)
    found = rows.withColumn("ancestor", F.last(F.when(F.col("cand"), F.col("slice_seq")), ignorenulls=True).over(w))
    return found.filter(~F.col("cand")).select("trace_id", F.col("slice_seq").alias("id"), "ancestor",
                                               (F.col("depth") - F.col("level")).alias("distance"))


def slice_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ancestor of every slice by parent links, with the distance between them."""
    cl = slice_ancestor_pairs(_slices(spark, data_dir)[1])
    return cl.select("trace_id", F.col("id").alias("slice_seq"), F.col("ancestor").alias("ancestor_seq"),
                     F.col("distance").cast("int"))


def slice_descendant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per slice: direct children, all descendants and the depth of its subtree."""
    s = materialize(_slices(spark, data_dir)[1])
    cl = materialize(slice_ancestor_pairs(s))
    g = cl.groupBy("trace_id", F.col("ancestor").alias("slice_seq")).agg(
        F.count(F.when(F.col("distance") == 1, 1)).alias("n_children"), F.count(F.lit(1)).alias("n_descendants"),
        F.max("distance").alias("max_rel_depth"))
    out = s.select("trace_id", "slice_seq").join(g, ["trace_id", "slice_seq"], "left")
    return out.select("trace_id", "slice_seq", F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
                      F.coalesce("n_descendants", F.lit(0)).cast("bigint").alias("n_descendants"),
                      F.coalesce("max_rel_depth", F.lit(0)).cast("int").alias("max_rel_depth"))


def cumulative_slice_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self time and subtree totals for every closed slice; an open slice's subtree is left out."""
    s = materialize(_slices(spark, data_dir)[1])
    cl = materialize(slice_ancestor_pairs(s))
    open_ids = s.filter(F.col("dur") < 0).select("trace_id", F.col("slice_seq").alias("ancestor"))
    under_open = cl.join(open_ids, ["trace_id", "ancestor"], "left_semi").select("trace_id", F.col("id").alias("slice_seq"))
    kept = (s.filter(F.col("dur") >= 0).join(under_open, ["trace_id", "slice_seq"], "left_anti")
            .select("trace_id", "slice_seq", "parent_seq", "name", "dur"))
    child = kept.groupBy("trace_id", F.col("parent_seq").alias("slice_seq")).agg(
        F.sum("dur").alias("_cdur"), F.count(F.lit(1)).alias("n_children"))
    selfd = (kept.join(child, ["trace_id", "slice_seq"], "left")
             .withColumn("self_dur", F.col("dur") - F.coalesce("_cdur", F.lit(0)))
             .withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    kcl = with_self(cl.join(kept.select("trace_id", F.col("slice_seq").alias("id")), ["trace_id", "id"], "left_semi"),
                    kept.select("trace_id", F.col("slice_seq").alias("id")), ["trace_id"])
    sub = (kcl.join(selfd.select("trace_id", F.col("slice_seq").alias("id"), "self_dur"), ["trace_id", "id"])
           .groupBy("trace_id", F.col("ancestor").alias("slice_seq"))
           .agg(F.count(F.lit(1)).alias("subtree_count"), F.sum("self_dur").alias("subtree_self_sum")))
    out = selfd.join(sub, ["trace_id", "slice_seq"])
    return out.select("trace_id", "slice_seq", "name", "dur", F.col("self_dur").cast("bigint"),
                      F.col("n_children").cast("bigint"), F.col("subtree_count").cast("bigint"),
                      F.col("subtree_self_sum").cast("bigint"))


def nearest_ancestor_where(nodes: DataFrame, closure: DataFrame, keys: list[str], match) -> DataFrame:
    """For each node, the nearest ancestor satisfying ``match(node_cols, ancestor_cols)`` and the
    number of ancestors that do. ``nodes`` has ``keys, id`` plus attribute columns."""
    a = nodes.select(*keys, F.col("id").alias("ancestor"), *[F.col(c).alias(f"a_{c}") for c in nodes.columns
                                                              if c not in keys and c != "id"])
    j = closure.join(nodes, [*keys, "id"]).join(a, [*keys, "ancestor"])
    j = j.filter(match)
    return j.groupBy(*keys, "id").agg(F.min_by("ancestor", "distance").alias("new_parent"),
                                      F.count(F.lit(1)).alias("n_matching"))


def slice_tree_drop_reparent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop uncategorized slices; kept slices attach to their nearest kept ancestor."""
    s = materialize(_slices(spark, data_dir)[1])
    cl = materialize(slice_ancestor_pairs(s))
    nodes = s.select("trace_id", F.col("slice_seq").alias("id"), "cat")
    near = nearest_ancestor_where(nodes, cl, ["trace_id"], F.col("cat").isNotNull() & F.col("a_cat").isNotNull())
    kept = nodes.filter(F.col("cat").isNotNull()).join(near, ["trace_id", "id"], "left")
    return kept.select("trace_id", F.col("id").alias("slice_seq"), F.col("new_parent").alias("new_parent_seq"),
                       F.coalesce("n_matching", F.lit(0)).cast("int").alias("new_depth"))


def slice_tree_group_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-parent each slice to its nearest ancestor of the same category (null is a category)."""
    s = materialize(_slices(spark, data_dir)[1])
    cl = materialize(slice_ancestor_pairs(s))
    nodes = s.select("trace_id", F.col("slice_seq").alias("id"), "cat")
    near = nearest_ancestor_where(nodes, cl, ["trace_id"], F.col("cat").eqNullSafe(F.col("a_cat")))
    out = nodes.join(near, ["trace_id", "id"], "left")
    return out.select("trace_id", F.col("id").alias("slice_seq"), "cat", F.col("new_parent").alias("new_parent_seq"))


# Joins with instants, thread states and memory ---------------------------------------------

def instant_in_slice_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thread-scoped instants with every slice open on their thread at that moment."""
    c = Corpus(spark, data_dir)
    ev = distinct_events(c.trace_events)
    slices = build_slices(ev, deduplicated=True)[0]
    bounds = trace_bounds(c)
    pts = ev.filter(F.col("ph").isin("i", "I") & F.col("tid").isNotNull()).select(
        *TRACK, F.col("seq").alias("instant_seq"), F.col("name").alias("instant_name"), "ts")
    iv = (slices.filter(F.col("dur") != 0)
          .join(bounds.select("trace_id", "end_ts"), "trace_id", "left")
          .select(*TRACK, F.col("slice_seq"), F.col("name").alias("slice_name"), "depth", F.col("ts").alias("s_ts"),
                  F.when(F.col("dur") > 0, F.col("ts") + F.col("dur"))
                  .otherwise(F.greatest(F.col("end_ts"), F.col("ts")) + 1).alias("s_end")))
    j = point_in_interval(pts, iv, TRACK, point_ts="ts", span=("s_ts", "s_end"), how="left")
    return j.select("p.trace_id", "p.instant_seq", "p.instant_name", "p.ts", "i.slice_seq", "i.slice_name", "i.depth")


def last_non_null_fill(spark: SparkSession, data_dir: str, following: int = 2) -> DataFrame:
    """Each event with the last known slice name among itself and the next ``following`` events
    of its thread; names outside that frame are forgotten."""
    ev = distinct_events(Corpus(spark, data_dir).trace_events)
    x = F.when(F.col("ph").isin("B", "X"), F.col("name"))
    w = Window.partitionBy(*TRACK).orderBy("ts", "seq").rowsBetween(0, following)
    return ev.select("trace_id", "seq", F.last(x, ignorenulls=True).over(w).alias("filled"))


def closed_states(c: Corpus, bounds: DataFrame) -> DataFrame:
    return close_open(thread_states(c.sched_events), bounds)


def thread_slice_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slices intersected with their thread's Running states: one row per overlapping pair."""
    c, s = _slices(spark, data_dir)
    bounds = trace_bounds(c)
    left = s.filter(F.col("dur") > 0).select("trace_id", "tid", "slice_seq", "ts",
                                              (F.col("ts") + F.col("dur")).alias("end"))
    right = (closed_states(c, bounds).filter(F.col("state") == "Running")
             .select("trace_id", "tid", F.col("ts").alias("state_ts"), F.col("ts"), "end", "cpu"))
    j = interval_join(left, right, ["trace_id", "tid"])
    return j.select("trace_id", "tid", "slice_seq", "state_ts", "cpu", F.col("ov_ts").alias("ts"),
                    (F.col("ov_end") - F.col("ov_ts")).alias("dur"))


def span_left_join(left: DataFrame, right: DataFrame, keys: list[str], left_id: str,
                   value: str) -> DataFrame:
    """Every piece of each left interval cut at the right boundaries inside it.

    ``left`` has ``keys, left_id, ts, end``; ``right`` has ``keys, ts, end, value`` and must not
    overlap itself within a key. Returns ``keys, left_id, ts, end, value`` with ``value`` null on
    the pieces no right interval covers. Each left interval also contributes a zero-length
    marker at its start, so the uncovered pieces (including wholly uncovered intervals) come
    from one window pass over covered pieces and markers, with no anti-join.
    """
    allp = interval_join(left, right, keys, left_markers=True).select(
        *keys, left_id, F.col("ts").alias("_lts"), F.col("end").alias("_lend"),
        F.coalesce("ov_ts", "ts").alias("ts"), F.coalesce("ov_end", "ts").alias("end"), value, "_marker")
    allp = spread_by_keys(allp, [*keys, left_id])
    w = Window.partitionBy(*keys, left_id).orderBy("ts", F.col("_marker").desc(), "end")
    prev_end = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    max_end = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    is_last = F.lead("ts").over(w).isNull()
    g = allp.select(*keys, left_id, "ts", "end", value, "_marker", "_lend", prev_end.alias("_prev"),
                    max_end.alias("_max"), is_last.alias("_is_last"))
    vtype = right.schema[value].dataType
    piece = F.struct(F.col("ts").alias("ts"), F.col("end").alias("end"), F.col(value).alias("v"))
    # Each row yields the gap before it, itself (unless a marker) and, for the last row, the tail.
    rows = F.array(
        F.when(~F.col("_marker") & (F.col("_prev") < F.col("ts")),
               F.struct(F.col("_prev").alias("ts"), F.col("ts").alias("end"), F.lit(None).cast(vtype).alias("v"))),
        F.when(~F.col("_marker"), piece),
        F.when(F.col("_is_last") & (F.col("_max") < F.col("_lend")),
               F.struct(F.col("_max").alias("ts"), F.col("_lend").alias("end"), F.lit(None).cast(vtype).alias("v"))))
    out = g.select(*keys, left_id, F.explode(F.filter(rows, lambda r: r.isNotNull())).alias("_p"))
    return out.select(*keys, left_id, F.col("_p.ts").alias("ts"), F.col("_p.end").alias("end"),
                      F.col("_p.v").alias(value))


def thread_slice_state_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every part of each top-level slice labelled with its thread's state, or null."""
    c, s = _slices(spark, data_dir)
    bounds = trace_bounds(c)
    left = s.filter((F.col("depth") == 0) & (F.col("dur") > 0)).select(
        "trace_id", "tid", "slice_seq", "ts", (F.col("ts") + F.col("dur")).alias("end"))
    right = closed_states(c, bounds).filter(F.col("end") > F.col("ts")).select("trace_id", "tid", "ts", "end", "state")
    out = span_left_join(left, right, ["trace_id", "tid"], "slice_seq", "state")
    return out.select("trace_id", "tid", "slice_seq", "ts", (F.col("end") - F.col("ts")).alias("dur"), "state")


def state_time_per_slice(slices: DataFrame, states: DataFrame) -> DataFrame:
    left = slices.filter(F.col("dur") > 0).select("trace_id", "tid", "slice_seq", "ts",
                                                  (F.col("ts") + F.col("dur")).alias("end"))
    right = states.select("trace_id", "tid", "ts", "end", "state")
    j = interval_join(left, right, ["trace_id", "tid"])
    return j.groupBy("trace_id", "slice_seq", "state").agg(
        F.sum(F.col("ov_end") - F.col("ov_ts")).cast("bigint").alias("time"))


def slice_time_in_thread_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each slice's wall time divides among its thread's scheduling states."""
    c, s = _slices(spark, data_dir)
    return state_time_per_slice(s, closed_states(c, trace_bounds(c)))


def gc_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Garbage-collection slices with their time split by thread state."""
    c, s = _slices(spark, data_dir)
    gc = s.filter(F.col("name").startswith("GC: ") & (F.col("dur") > 0))
    st = state_time_per_slice(gc, closed_states(c, trace_bounds(c)))

    def pick(*codes):
        return F.coalesce(F.sum(F.when(F.col("state").isin(*codes), F.col("time"))), F.lit(0)).cast("bigint")

    per = st.groupBy("trace_id", "slice_seq").agg(pick("Running").alias("running"), pick("R", "R+").alias("runnable"),
                                                  pick("S").alias("sleeping"), pick("D", "DK").alias("blocked"))
    out = gc.join(per, ["trace_id", "slice_seq"], "left")
    return out.select("trace_id", "slice_seq", "pid", "tid", "ts", "dur",
                      F.expr("substring(name, 5)").alias("gc_type"),
                      *[F.coalesce(k, F.lit(0)).cast("bigint").alias(k) for k in ("running", "runnable", "sleeping",
                                                                                  "blocked")])


def slice_rss_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each top-level slice with its process's anonymous memory at the slice start (as of)."""
    from spantrail.plans.counters import import_counters
    c, s = _slices(spark, data_dir)
    left = s.filter(F.col("depth") == 0).select("trace_id", "slice_seq", "pid", "ts")
    right = (import_counters(c.counter_samples)[0].filter(F.col("name") == "mem.rss.anon")
             .select("trace_id", "pid", "ts", "value"))
    # At equal time samples come first (inclusive) and the largest value wins.
    a = asof_backward(left, right, ["trace_id", "pid"], ["value"], ["slice_seq"], tie=["value"])
    return a.select("trace_id", "slice_seq", "pid", "ts", F.col("asof_value").alias("rss_anon"),
                    F.col("asof_ts").alias("rss_ts"))


# Context, pivots and declarative metrics ---------------------------------------------------

def _context(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    ev = c.trace_events
    return slice_context(build_slices(ev)[0], ev, process_lifetimes(c.process_records))


def slice_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot-table totals of top-level slice time for every prefix of (process, thread, name)."""
    ctx = _context(spark, data_dir).filter((F.col("depth") == 0) & (F.col("dur") >= 0))
    r = ctx.rollup("process_name", "thread_name", "name").agg(
        F.sum("dur").alias("total_dur"), F.count(F.lit(1)).alias("count"),
        F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 7, 0).when(F.col("_gid") == 3, 1).when(F.col("_gid") == 1, 2).otherwise(3)
    return r.select(level.cast("int").alias("level"), "process_name", "thread_name", "name",
                    F.col("total_dur").cast("bigint"), F.col("count").cast("bigint"))


def metric_summary_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declarative metric 'slice_time_by_process': top-level slice time per trace, process and
    name, in summary form (one value per dimension tuple, null values dropped)."""
    from spantrail.plans.summary import MetricSpec, evaluate_metric
    spec = MetricSpec(metric_id="slice_time_by_process", dimensions=["trace_id", "process_name", "name"],
                      value="dur", aggregate="sum",
                      filters=[F.col("depth") == 0, F.col("dur") >= 0])
    return evaluate_metric(_context(spark, data_dir), spec)


def structured_slice_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """A structured query: binder slices on any named thread, grouped by trace and name."""
    from spantrail.plans.summary import QuerySpec, run_query
    spec = QuerySpec(name_glob="binder*", thread_glob="*", closed_only=True, group_by=["trace_id", "name"],
                     aggregates={"count": ("count", None), "sum_dur": ("sum", "dur"), "min_dur": ("min", "dur"),
                                 "max_dur": ("max", "dur"), "mean_dur": ("mean", "dur"),
                                 "median_dur": ("median", "dur"),
                                 "weighted_mean_depth": ("duration_weighted_mean", "depth")})
    return run_query(_context(spark, data_dir), spec)


# Flattening ---------------------------------------------------------------------------------

def flatten_slices(slices: DataFrame, windows: DataFrame) -> DataFrame:
    """Each moment of a track owned by its deepest slice, with gap rows between top-level slices.

    ``slices`` must have an ``end`` (open slices already closed); ``windows`` has ``trace_id,
    start, end_w``. Slices starting before the window are dropped with their descendants, and
    slices are cut at the window end. A start hands ownership to the slice and an end hands it
    back to the parent; at equal times ends apply before starts, deepest end first and shallowest
    start first, so the last event at a time decides the owner from then on. When a job reads a
    lot of input (``spantrail.flatten.chunkSeconds`` or the size rule) the ownership sweep and
    the merging of pieces into runs work per time chunk, with what crosses chunk borders carried
    by the chunked operators.
    """
    chunk_ns = chunk_ns_for(slices, "spantrail.flatten.chunkSeconds")
    s = slices.join(windows, "trace_id")
    # The root of each slice is the latest top-level slice that began at or before it.
    if chunk_ns:
        roots = s.filter(F.col("depth") == 0).select(*TRACK, "ts", F.col("slice_seq").alias("root_seq"))
        s = (asof_backward(s, roots, TRACK, ["root_seq"], ["slice_seq"], tie=["root_seq"], setting_ns=chunk_ns)
             .withColumnRenamed("asof_root_seq", "root_seq").withColumnRenamed("asof_ts", "_root_ts"))
    else:
        w_root = Window.partitionBy(*TRACK).orderBy("ts", "slice_seq").rowsBetween(Window.unboundedPreceding,
                                                                                   Window.currentRow)
        root = F.struct(F.col("slice_seq").alias("seq"), F.col("ts").alias("ts"))
        r = F.last(F.when(F.col("depth") == 0, root), ignorenulls=True).over(w_root)
        s = s.withColumn("_r", r).withColumn("root_seq", F.col("_r.seq")).withColumn("_root_ts", F.col("_r.ts"))
    # A root that begins before the window takes its whole subtree with it.
    s = (s.filter((F.col("_root_ts") >= F.col("start")) & (F.col("ts") < F.col("end_w")))
         .withColumn("end", F.least("end", "end_w")).filter(F.col("end") > F.col("ts")))
    owner = F.struct(F.col("slice_seq").alias("seq"), F.col("root_seq").alias("root"))
    parent = F.struct(F.col("parent_seq").alias("seq"), F.col("root_seq").alias("root"))
    no_owner = F.struct(F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("bigint").alias("root"))
    ev = s.select(*TRACK, F.explode(F.array(
        F.struct(F.col("ts").alias("t"), F.lit(1).alias("kind"), F.col("depth").alias("o"), owner.alias("owner")),
        F.struct(F.col("end").alias("t"), F.lit(0).alias("kind"), (-F.col("depth")).alias("o"),
                 F.when(F.col("depth") > 0, parent).otherwise(no_owner).alias("owner")))).alias("e")).select(
        *TRACK, "e.*")
    per_t = ev.groupBy(*TRACK, "t").agg(F.max_by("owner", F.struct("kind", "o")).alias("owner"))
    if chunk_ns:
        n = lead_across_chunks(per_t, TRACK, ["t"], ["t"], chunk_ns)
        pieces = n.select(*TRACK, F.col("t").alias("ts"), F.col("next_t").alias("_next"), "owner").filter(
            F.col("_next").isNotNull() & (F.col("_next") > F.col("ts")))
        p = lag_across_chunks(pieces, TRACK, ["ts"], ["owner"], chunk_ns)
        p = p.withColumn("_chg", F.coalesce(~F.col("prev_owner").eqNullSafe(F.col("owner")), F.lit(True)).cast("int"))
        runs = chunked_running_sum(p.drop("prev_owner"), TRACK, "ts", "_chg", "_run", chunk_ns=chunk_ns)
    else:
        w = Window.partitionBy(*TRACK).orderBy("t")
        pieces = per_t.select(*TRACK, F.col("t").alias("ts"), F.lead("t").over(w).alias("_next"), "owner").filter(
            F.col("_next").isNotNull() & (F.col("_next") > F.col("ts")))
        # Merge consecutive pieces with the same owner into one run.
        changed = ~F.lag("owner").over(w.orderBy("ts")).eqNullSafe(F.col("owner"))
        runs = (pieces.withColumn("_chg", F.coalesce(changed, F.lit(True)).cast("int"))
                .withColumn("_run", F.sum("_chg").over(Window.partitionBy(*TRACK).orderBy("ts")
                                                      .rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    out = runs.groupBy(*TRACK, "_run").agg(F.min("ts").alias("ts"), F.max("_next").alias("_end"),
                                           F.first("owner").alias("owner"))
    return out.select(*TRACK, "ts", (F.col("_end") - F.col("ts")).alias("dur"),
                      F.col("owner.seq").alias("slice_seq"), F.col("owner.root").alias("root_seq"))


def flat_slice_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each thread's nested slices flattened so the innermost slice owns every moment."""
    c, s = _slices(spark, data_dir)
    bounds = trace_bounds(c)
    closed = close_open(s, bounds)
    windows = bounds.select("trace_id", F.col("start_ts").alias("start"), F.col("end_ts").alias("end_w"))
    return flatten_slices(closed, windows)


def slice_self_time_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self time of slices (the moments a slice is the innermost one on its thread) split by the
    thread's scheduling state: ``trace_id, name, state, self_time, n_slices`` per slice name."""
    c, s = _slices(spark, data_dir)
    bounds = trace_bounds(c)
    windows = bounds.select("trace_id", F.col("start_ts").alias("start"), F.col("end_ts").alias("end_w"))
    flat = (flatten_slices(close_open(s, bounds), windows).filter(F.col("slice_seq").isNotNull())
            .select("trace_id", "tid", F.struct("slice_seq", F.col("ts").alias("start")).alias("piece"), "ts",
                    (F.col("ts") + F.col("dur")).alias("end")))
    states = closed_states(c, bounds).filter(F.col("end") > F.col("ts")).select("trace_id", "tid", "ts", "end",
                                                                                "state")
    spans = span_left_join(flat.select("trace_id", "tid", "piece", "ts", "end"), states, ["trace_id", "tid"], "piece",
                           "state")
    of_slice = ["trace_id", "slice_seq"]
    spans, names = spread_together(spans.withColumn("slice_seq", F.col("piece.slice_seq")), s.select(*of_slice, "name"), of_slice)
    # Added up per slice first, where its spans already are, so few rows are left to bring together by name.
    per_slice = spans.join(names, of_slice).groupBy(*of_slice, "name", "state").agg(
        F.sum(F.col("end") - F.col("ts")).alias("time"))
    return per_slice.groupBy("trace_id", "name", "state").agg(
        F.sum("time").cast("bigint").alias("self_time"), F.count("slice_seq").alias("n_slices"))
