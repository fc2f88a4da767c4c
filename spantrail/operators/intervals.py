"""Interval algebra on DataFrames.

Intervals are half-open ``[ts, end)`` in integer nanoseconds and always scoped by key columns
(at least ``trace_id``). Spark has no interval index, and a plain inequality join is quadratic
per key, so overlaps are found with two shuffle-friendly patterns:

* **binned join** (:func:`interval_join`): each interval is exploded to the fixed-width time
  bins it touches, the two sides are equi-joined on ``keys + bin``, the overlap is tested, and a
  pair is kept only in the bin that holds the later of the two starts, so no ``distinct`` is
  needed. Works for inputs that overlap themselves (nested slices).
* **sweep** (:func:`sweep_segments`): for inputs that do not overlap themselves within a key,
  the boundaries of all inputs cut the timeline into elementary segments, and each segment
  carries the latest value of every input forward with ``last(ignorenulls)``. Span joins (inner,
  left, outer) are then only filters on which inputs cover a segment.

Running sums over a whole trace (overlap counts) would put a whole trace in one task; they are
computed per time chunk and stitched with a small per-chunk prefix (:func:`chunked_running_sum`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spantrail.session import materialize

DEFAULT_BIN_NS = 1_000_000_000
DEFAULT_CHUNK_NS = 60_000_000_000
# Bin number no interval can fall in; rows in it mark the left intervals of a join.
MARKER_BIN = -(2 ** 62)


# Inputs larger than this (bytes of input files) are processed per time chunk of a key.
CHUNKED_INPUT_BYTES = 32 << 30
DEFAULT_KEY_CHUNK_NS = 60_000_000_000
# Bytes of input files whose rows one task of a per-key window job takes.
INPUT_BYTES_PER_TASK = 2 << 20


_INPUT_BYTES: dict[tuple[str, ...], int] = {}


def input_bytes(df: DataFrame) -> int:
    """Total size of the files a DataFrame reads (cached per file set). Unlike the optimizer's
    estimate, which grows without bound through explodes and joins, this is the real input."""
    files = tuple(sorted(df.inputFiles()))
    if files not in _INPUT_BYTES:
        jvm = df.sparkSession._jvm
        conf = df.sparkSession._jsc.hadoopConfiguration()
        total = 0
        for f in files:
            path = jvm.org.apache.hadoop.fs.Path(f)
            total += path.getFileSystem(conf).getFileStatus(path).getLen()
        _INPUT_BYTES[files] = total
    return _INPUT_BYTES[files]


def input_parts(*sides: DataFrame) -> int:
    """Number of tasks for per-key work, which grows with the files that ``sides`` read; 0 if they read none."""
    return -(-sum(input_bytes(df) for df in sides) // INPUT_BYTES_PER_TASK)


def spread_by_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` partitioned by ``keys`` into a number of parts that grows with the input files.

    Spark merges small shuffle partitions by their compressed size. Chains of windows need up to fifty
    times that in memory, so partitions with a fixed number, which Spark leaves alone, keep a task small.
    """
    columns = [F.col(k) for k in keys]
    parts = input_parts(df)
    if not parts:
        return df.repartition(*columns)
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, parts), *columns)


def spread_together(left: DataFrame, right: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Both sides of an equi-join on ``keys``, partitioned alike into a number of parts that grows with
    the input files, so the rows that one task sorts and joins do not. Small inputs are left to Spark."""
    parts = input_parts(left, right)
    if parts <= left.sparkSession.sparkContext.defaultParallelism:
        return left, right
    return tuple(df.repartition(parts, *[F.col(k) for k in keys]) for df in (left, right))


def chunk_ns_for(df: DataFrame, setting: str) -> int | None:
    """Time-chunk length for per-key windows over ``df``: the session setting ``setting`` in
    seconds if present (0 turns chunks off), else one-minute chunks when the files ``df`` reads
    exceed :data:`CHUNKED_INPUT_BYTES`, else None (one window partition per key)."""
    conf = df.sparkSession.conf.get(setting, None)
    if conf is not None:
        return int(float(conf) * 1_000_000_000) or None
    return DEFAULT_KEY_CHUNK_NS if input_bytes(df) > CHUNKED_INPUT_BYTES else None


def explode_bins(df: DataFrame, start: str, end: str, width: int, out: str = "_bin") -> DataFrame:
    """One row per fixed-width bin that ``[start, end)`` touches; zero-length intervals get the
    bin of their start."""
    first = F.floor(F.col(start) / F.lit(width)).cast("bigint")
    last = F.floor((F.greatest(F.col(end) - 1, F.col(start))) / F.lit(width)).cast("bigint")
    return df.withColumn(out, F.explode(F.sequence(first, last)))


def interval_join(left: DataFrame, right: DataFrame, keys: list[str],
                  left_span: tuple[str, str] = ("ts", "end"), right_span: tuple[str, str] = ("ts", "end"),
                  bin_ns: int = DEFAULT_BIN_NS, left_markers: bool = False) -> DataFrame:
    """All pairs of overlapping intervals with equal ``keys`` (inner join).

    The right side's span columns are renamed ``r_<name>``; other columns of both sides are kept
    and must not clash except on ``keys``. The result adds ``ov_ts`` and ``ov_end``, the
    intersection. Pairs overlap when they share positive length.

    With ``left_markers`` every left interval also yields one row with null right columns and
    ``_marker`` true, from the same pass over the left side (a bin no right row can have, joined
    with a left outer join), so callers that need every left interval do not read it twice.
    """
    ls, le = left_span
    rs, re = right_span
    right = right.withColumnRenamed(rs, f"r_{rs}").withColumnRenamed(re, f"r_{re}")
    if left_markers:
        first = F.floor(F.col(ls) / F.lit(bin_ns)).cast("bigint")
        last = F.floor(F.greatest(F.col(le) - 1, F.col(ls)) / F.lit(bin_ns)).cast("bigint")
        lb = left.withColumn("_bin", F.explode(F.concat(F.array(F.lit(MARKER_BIN)), F.sequence(first, last))))
    else:
        lb = explode_bins(left, ls, le, bin_ns, "_bin")
    rb = explode_bins(right, f"r_{rs}", f"r_{re}", bin_ns, "_bin")
    lb, rb = spread_together(lb, rb, [*keys, "_bin"])
    cond = [F.col(f"l.{k}") == F.col(f"r.{k}") for k in keys] + [F.col("l._bin") == F.col("r._bin")]
    ov_ts = F.greatest(F.col(f"l.{ls}"), F.col(f"r.r_{rs}"))
    ov_end = F.least(F.col(f"l.{le}"), F.col(f"r.r_{re}"))
    owner_bin = F.floor(ov_ts / F.lit(bin_ns)).cast("bigint") == F.col("l._bin")
    on = reduce(lambda a, b: a & b, cond) & (ov_ts < ov_end) & owner_bin
    rcols = [c for c in right.columns if c not in keys]
    if not left_markers:
        joined = lb.alias("l").join(rb.alias("r"), on)
        return joined.select(*[F.col(f"l.{c}") for c in left.columns], *[F.col(f"r.{c}") for c in rcols],
                             ov_ts.alias("ov_ts"), ov_end.alias("ov_end"))
    joined = lb.alias("l").join(rb.alias("r"), on, "left")
    marker = F.col("l._bin") == F.lit(MARKER_BIN)
    return (joined.filter(marker | F.col(f"r.r_{rs}").isNotNull())
            .select(*[F.col(f"l.{c}") for c in left.columns], *[F.col(f"r.{c}") for c in rcols],
                    F.when(~marker, ov_ts).alias("ov_ts"), F.when(~marker, ov_end).alias("ov_end"),
                    marker.alias("_marker")))


def point_in_interval(points: DataFrame, intervals: DataFrame, keys: list[str], point_ts: str = "ts",
                      span: tuple[str, str] = ("ts", "end"), bin_ns: int = DEFAULT_BIN_NS,
                      closed_end: bool = False, how: str = "inner", null_keys: bool = False) -> DataFrame:
    """Pairs of a point and an interval with equal keys and ``start <= t < end`` (``<=`` with
    ``closed_end``). Points are not exploded: each lands in one bin; intervals are exploded.
    ``how="left"`` keeps each unmatched point once, with null interval columns; ``null_keys`` makes
    null a key value of its own."""
    s, e = span
    last = F.col(e) + 1 if closed_end else F.col(e)
    ib = explode_bins(intervals.withColumn("_last", last), s, "_last", bin_ns, "_bin").drop("_last")
    pb = points.withColumn("_bin", F.floor(F.col(point_ts) / F.lit(bin_ns)).cast("bigint"))
    cond = [F.col(f"p.{k}").eqNullSafe(F.col(f"i.{k}")) if null_keys else F.col(f"p.{k}") == F.col(f"i.{k}") for k in keys] + [F.col("p._bin") == F.col("i._bin")]
    inside = (F.col(f"i.{s}") <= F.col(f"p.{point_ts}")) & (
        (F.col(f"p.{point_ts}") <= F.col(f"i.{e}")) if closed_end else (F.col(f"p.{point_ts}") < F.col(f"i.{e}")))
    # Each point lies in exactly one bin, so a left join keeps every point once when unmatched.
    return pb.alias("p").join(ib.alias("i"), reduce(lambda a, b: a & b, cond) & inside, how)


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null equals null (keys such as a slice name may be null)."""
    cond = reduce(lambda a, b: a & b, [F.col(f"_a.{k}").eqNullSafe(F.col(f"_b.{k}")) for k in keys])
    joined = left.alias("_a").join(right.alias("_b"), cond, how)
    other = [c for c in right.columns if c not in keys]
    keep = [F.coalesce(F.col(f"_a.{k}"), F.col(f"_b.{k}")).alias(k) if how in ("full", "outer")
            else F.col(f"_a.{k}") for k in keys]
    return joined.select(*keep, *[F.col(f"_a.{c}") for c in left.columns if c not in keys],
                         *[F.col(f"_b.{c}") for c in other])


def chunked_running_sum(df: DataFrame, keys: list[str], ts: str, values: list[str] | str,
                        outs: list[str] | str, order: list[str] | None = None,
                        chunk_ns: int = DEFAULT_CHUNK_NS) -> DataFrame:
    """Running sums of ``values`` per ``keys`` ordered by ``ts`` (then ``order``), without putting
    a whole key in one task.

    Rows are windowed per ``(keys, chunk)`` where ``chunk = ts div chunk_ns``; the totals of all
    earlier chunks come from a per-chunk aggregate, whose size is the number of chunks, and are
    joined back on ``(keys, chunk)`` with null-safe key equality.
    """
    values = [values] if isinstance(values, str) else list(values)
    outs = [outs] if isinstance(outs, str) else list(outs)
    order = order or []
    # The rows feed both the per-chunk totals and the in-chunk windows; written once.
    d = materialize(df.withColumn("_chunk", F.floor(F.col(ts) / F.lit(chunk_ns)).cast("bigint")))
    totals = d.groupBy(*keys, "_chunk").agg(*[F.sum(v).alias(f"_ctot{i}") for i, v in enumerate(values)])
    w_chunks = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_chunk", *[F.coalesce(F.sum(f"_ctot{i}").over(w_chunks), F.lit(0)).alias(f"_off{i}")
                                               for i in range(len(values))])
    w_in = Window.partitionBy(*keys, "_chunk").orderBy(ts, *order).rowsBetween(Window.unboundedPreceding,
                                                                               Window.currentRow)
    local = d
    for i, v in enumerate(values):
        local = local.withColumn(f"_loc{i}", F.sum(v).over(w_in))
    out = null_safe_join(local, offsets, [*keys, "_chunk"])
    for i, o in enumerate(outs):
        out = out.withColumn(o, F.col(f"_off{i}") + F.col(f"_loc{i}"))
    return out.drop("_chunk", *[f"_off{i}" for i in range(len(values))], *[f"_loc{i}" for i in range(len(values))])


def overlap_count(df: DataFrame, keys: list[str], ts: str = "ts", end: str = "end",
                  chunk_ns: int = DEFAULT_CHUNK_NS) -> DataFrame:
    """Open-interval count at every distinct start or end, per key.

    ``end`` null means the interval never closes. Returns ``keys, ts, value`` with one row per
    distinct endpoint, even when the count does not change there.
    """
    deltas = df.select(*keys, F.explode(F.array(
        F.struct(F.col(ts).alias("t"), F.lit(1).alias("d")),
        F.struct(F.col(end).alias("t"), F.lit(-1).alias("d")))).alias("_e")) \
        .select(*keys, F.col("_e.t").alias("ts"), F.col("_e.d").alias("d")) \
        .filter(F.col("ts").isNotNull())
    per_ts = deltas.groupBy(*keys, "ts").agg(F.sum("d").alias("d"))
    return chunked_running_sum(per_ts, keys, "ts", "d", "value", chunk_ns=chunk_ns).select(
        *keys, "ts", F.col("value").cast("bigint").alias("value"))


def merge_intervals(df: DataFrame, keys: list[str], ts: str = "ts", end: str = "end",
                    epsilon: int = 0, order: list[str] | None = None, more: list[Column] | None = None) -> DataFrame:
    """Union of intervals per key, joining gaps of at most ``epsilon``.

    Returns ``keys, ts, end, n`` and the aggregates in ``more``, with one row per merged period. A row starts a new period when
    its start exceeds the largest earlier end by more than ``epsilon`` (gap grouping). For large
    inputs (``spantrail.merge.chunkSeconds`` or the size rule) the largest earlier end is taken
    per ``(key, time chunk)`` together with the largest end of all earlier chunks, and period
    numbers are a chunked running sum, so one busy key is not one task.
    """
    order = order or []
    chunk_ns = chunk_ns_for(df, "spantrail.merge.chunkSeconds")
    if chunk_ns:
        ck = [*keys, "_chunk"]
        d = df.withColumn("_chunk", F.floor(F.col(ts) / F.lit(chunk_ns)).cast("bigint")).repartition(*ck)
        w = Window.partitionBy(*ck).orderBy(ts, *order)
        d = d.withColumn("_lprev", F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1)))
        mx = d.groupBy(*ck).agg(F.max(end).alias("_cmax"))
        wc = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
        carry = mx.select(*ck, F.max("_cmax").over(wc).alias("_kprev"))
        d = null_safe_join(d, carry, ck, "left")
        prev_end = F.greatest(F.col("_lprev"), F.col("_kprev"))
        d = d.withColumn("_new", F.when(prev_end.isNull() | (F.col(ts) > prev_end + epsilon), 1).otherwise(0))
        g = chunked_running_sum(d.drop("_chunk", "_lprev", "_kprev"), keys, ts, "_new", "_grp", order=order,
                                chunk_ns=chunk_ns)
    else:
        w = Window.partitionBy(*keys).orderBy(ts, *order)
        prev_end = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
        g = (df.withColumn("_new", F.when(prev_end.isNull() | (F.col(ts) > prev_end + epsilon), 1).otherwise(0))
             .withColumn("_grp", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return g.groupBy(*keys, "_grp").agg(F.min(ts).alias("ts"), F.max(end).alias("end"),
                                        F.count(F.lit(1)).alias("n"), *(more or [])).drop("_grp")


def self_intersect(df: DataFrame, keys: list[str], item: str, ts: str = "ts", end: str = "end",
                   bin_ns: int = DEFAULT_BIN_NS) -> DataFrame:
    """Which intervals of each key are open together, for every stretch between two endpoints.

    The distinct starts and ends of a key are its points. Returns one row for each point and each
    interval with ``ts <= point <= end``: ``keys``, ``ts`` (the point), ``dur`` (time to the key's next
    point, 0 at the last), ``item`` and ``ends_here``. Points fall into time bins and intervals are
    matched bin by bin, so neither a busy key nor a long interval is one task.
    """
    points = df.select(*keys, F.explode(F.array(ts, end)).alias("ts")).distinct()
    points = lead_across_chunks(points, keys, ["ts"], ["ts"], DEFAULT_KEY_CHUNK_NS).select(
        *keys, "ts", F.coalesce(F.col("next_ts") - F.col("ts"), F.lit(0)).alias("dur"))
    spans = df.select(*keys, F.col(ts).alias("_from"), F.col(end).alias("_to"), item)
    pairs = point_in_interval(points, spans, keys, span=("_from", "_to"), bin_ns=bin_ns, closed_end=True, null_keys=True)
    return pairs.select(*[F.col(f"p.{k}").alias(k) for k in keys], "p.ts", "p.dur", f"i.{item}",
                        (F.col("i._to") == F.col("p.ts")).alias("ends_here"))


def sweep_with_shared(sides: dict[str, DataFrame], shared: dict[str, DataFrame], keys: list[str],
                      shared_keys: list[str]) -> DataFrame:
    """:func:`sweep_segments` where the ``shared`` sides have only ``shared_keys`` and apply to every
    one of the ``keys`` that some row of ``sides`` has. Keys without rows get no copy."""
    present = reduce(DataFrame.unionByName, [df.select(*keys) for df in sides.values()]).distinct()
    spread = {name: null_safe_join(present, df, shared_keys) for name, df in shared.items()}
    return sweep_segments({**sides, **spread}, keys)


def sweep_segments(sides: dict[str, DataFrame], keys: list[str], ts: str = "ts", end: str = "end") -> DataFrame:
    """Cut the timeline of each key at every boundary of every side.

    ``sides`` maps a side name to a DataFrame of non-self-overlapping intervals with ``keys``,
    ``ts``, ``end`` and a ``value`` column (any type). Returns ``keys, ts, end`` and, for each side
    name, the value of the interval covering the segment (null when none covers it), for every
    elementary segment of positive length covered by at least one side.
    """
    names = list(sides)
    marks = []
    for name, df in sides.items():
        covered = F.struct(F.lit(True).alias("on"), F.col("value").alias("v"))
        off = F.struct(F.lit(False).alias("on"), F.lit(None).cast(df.schema["value"].dataType).alias("v"))
        ev = df.select(*keys, F.explode(F.array(
            F.struct(F.col(ts).alias("t"), F.lit(1).alias("o"), covered.alias("m")),
            F.struct(F.col(end).alias("t"), F.lit(0).alias("o"), off.alias("m")))).alias("_x"))
        marks.append(ev.select(*keys, F.col("_x.t").alias("t"), F.col("_x.o").alias(f"_o_{name}"),
                               F.col("_x.m").alias(f"_m_{name}")))
    allm = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), marks)
    # One row per (key, t); at equal times a start of a side beats an end of the same side.
    per_t = allm.groupBy(*keys, "t").agg(*[F.max_by(f"_m_{n}", f"_o_{n}").alias(f"_m_{n}") for n in names])
    chunk_ns = chunk_ns_for(allm, "spantrail.sweep.chunkSeconds")
    if chunk_ns:
        carried = _carry_markers_chunked(per_t, keys, names, chunk_ns)
    else:
        w = Window.partitionBy(*keys).orderBy("t")
        carried = per_t
        for n in names:
            carried = carried.withColumn(f"_c_{n}", F.last(f"_m_{n}", ignorenulls=True).over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        carried = carried.withColumn("_next", F.lead("t").over(w))
    seg = carried.filter(F.col("_next").isNotNull() & (F.col("_next") > F.col("t")))
    cov = reduce(lambda a, b: a | b, [F.coalesce(F.col(f"_c_{n}.on"), F.lit(False)) for n in names])
    return seg.filter(cov).select(
        *keys, F.col("t").alias(ts), F.col("_next").alias(end),
        *[F.when(F.col(f"_c_{n}.on"), F.col(f"_c_{n}.v")).alias(n) for n in names])


def _carry_markers_chunked(per_t: DataFrame, keys: list[str], names: list[str], chunk_ns: int) -> DataFrame:
    """Latest marker of every side and the next boundary, per ``(key, time chunk)``: a chunk
    starts from the last markers of the nearest earlier chunks that have them."""
    ck = [*keys, "_chunk"]
    d = per_t.withColumn("_chunk", F.floor(F.col("t") / F.lit(chunk_ns)).cast("bigint")).repartition(*ck)
    w = Window.partitionBy(*ck).orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for n in names:
        d = d.withColumn(f"_c_{n}", F.last(f"_m_{n}", ignorenulls=True).over(w))
    last = d.groupBy(*ck).agg(*[F.max_by(f"_m_{n}", F.when(F.col(f"_m_{n}").isNotNull(), F.col("t"))).alias(f"_l_{n}")
                                for n in names])
    wc = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = last.select(*ck, *[F.last(f"_l_{n}", ignorenulls=True).over(wc).alias(f"_k_{n}") for n in names])
    d = null_safe_join(d, carry, ck, "left")
    for n in names:
        d = d.withColumn(f"_c_{n}", F.coalesce(f"_c_{n}", f"_k_{n}")).drop(f"_k_{n}")
    d = lead_across_chunks(d.drop("_chunk"), keys, ["t"], ["t"], chunk_ns, partitioned=True)
    return d.withColumnRenamed("next_t", "_next").drop("_has_next")


def clip(df: DataFrame, lo: Column, hi: Column, ts: str = "ts", end: str = "end") -> DataFrame:
    """Keep the part of each interval inside ``[lo, hi)``; rows left with no length are dropped."""
    return (df.withColumn(ts, F.greatest(F.col(ts), lo)).withColumn(end, F.least(F.col(end), hi))
            .filter(F.col(end) > F.col(ts)))


def lead_across_chunks(df: DataFrame, keys: list[str], order: list[str], cols: list[str],
                       chunk_ns: int, partitioned: bool = False) -> DataFrame:
    """``lead`` of ``cols`` per ``keys`` in ``order`` (first order column is the time), computed
    per ``(keys, time chunk)`` so one busy key is not one task.

    Adds ``_has_next`` and ``next_<col>`` for each column. The last row of a chunk takes the
    first row of the nearest later chunk that has rows, from a per-chunk summary joined back
    with null-safe keys. ``partitioned`` skips the repartition when the input is already
    partitioned by ``keys`` and the same chunks.
    """
    ck = [*keys, "_chunk"]
    d = df.withColumn("_chunk", F.floor(F.col(order[0]) / F.lit(chunk_ns)).cast("bigint"))
    if not partitioned:
        d = d.repartition(*[F.col(k) for k in ck])
    w = Window.partitionBy(*ck).orderBy(*order)
    row = F.struct(*[F.col(c).alias(c) for c in cols])
    d = d.withColumn("_lead", F.lead(row).over(w)).withColumn("_last", F.lead(F.lit(1)).over(w).isNull())
    first = d.groupBy(*ck).agg(F.min_by(row, F.struct(*order)).alias("_first"))
    wc = Window.partitionBy(*keys).orderBy(F.col("_chunk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = first.withColumn("_carry", F.last("_first", ignorenulls=True).over(wc)).drop("_first")
    joined = null_safe_join(d, carry, ck, "left")
    nxt = F.when(F.col("_last"), F.col("_carry")).otherwise(F.col("_lead"))
    out = joined.withColumn("_next", nxt).withColumn("_has_next", F.col("_next").isNotNull())
    for c in cols:
        out = out.withColumn(f"next_{c}", F.col("_next")[c])
    return out.drop("_lead", "_last", "_carry", "_next", "_chunk")


def lag_across_chunks(df: DataFrame, keys: list[str], order: list[str], cols: list[str],
                      chunk_ns: int, partitioned: bool = False) -> DataFrame:
    """``lag`` of ``cols`` per ``keys`` in ``order``, computed per ``(keys, time chunk)``.

    Adds ``prev_<col>`` for each column; the first row of a chunk takes the last row of the
    nearest earlier chunk that has rows, from a per-chunk summary.
    """
    ck = [*keys, "_chunk"]
    d = df.withColumn("_chunk", F.floor(F.col(order[0]) / F.lit(chunk_ns)).cast("bigint"))
    if not partitioned:
        d = d.repartition(*[F.col(k) for k in ck])
    w = Window.partitionBy(*ck).orderBy(*order)
    row = F.struct(*[F.col(c).alias(c) for c in cols])
    d = d.withColumn("_lag", F.lag(row).over(w)).withColumn("_first", F.lag(F.lit(1)).over(w).isNull())
    last = d.groupBy(*ck).agg(F.max_by(row, F.struct(*order)).alias("_last"))
    wc = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = last.withColumn("_carry", F.last("_last", ignorenulls=True).over(wc)).drop("_last")
    joined = null_safe_join(d, carry, ck, "left")
    out = joined.withColumn("_prev", F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag")))
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.col("_prev")[c])
    return out.drop("_lag", "_first", "_carry", "_prev", "_chunk")


def asof_backward(left: DataFrame, right: DataFrame, keys: list[str], payload: list[str],
                  left_id: list[str], tie: list[str] | None = None, setting_ns: int | None = None) -> DataFrame:
    """For each left row, the latest right row of the same ``keys`` with ``ts`` at or before the
    left row's ``ts`` (ties on ``ts`` go to the largest ``tie`` values). Adds ``asof_<col>`` for
    each ``payload`` column of ``right`` (null when there is none).

    Both sides are unioned and the latest right row is carried forward with
    ``last(ignorenulls)``; right rows sort before left rows at equal time, so the match is
    inclusive. For large inputs (``spantrail.asof.chunkSeconds`` or the size rule) the carry runs
    per ``(key, time chunk)`` and a chunk starts from the last right row of earlier chunks;
    ``setting_ns`` passes a chunk length chosen by the caller.
    """
    tie = tie or []
    rstruct = F.struct(F.col("ts").alias("ts"), *[F.col(c).alias(c) for c in payload])
    # Left columns ride along through the union, so no join back onto the left side is needed.
    lcols = [c for c in left.columns if c not in keys and c != "ts"]
    r = right.select(*keys, "ts", F.lit(0).alias("_side"), *[F.col(c).alias(f"_tie{i}") for i, c in enumerate(tie)],
                     rstruct.alias("_r"), *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in lcols])
    l_ = left.select(*keys, "ts", F.lit(1).alias("_side"),
                     *[F.lit(None).cast(right.schema[c].dataType).alias(f"_tie{i}") for i, c in enumerate(tie)],
                     F.lit(None).cast(r.schema["_r"].dataType).alias("_r"), *lcols)
    u = r.unionByName(l_)
    order = ["ts", "_side", *[f"_tie{i}" for i in range(len(tie))], *left_id]
    chunk_ns = setting_ns or chunk_ns_for(u, "spantrail.asof.chunkSeconds")
    if chunk_ns:
        ck = [*keys, "_chunk"]
        u = u.withColumn("_chunk", F.floor(F.col("ts") / F.lit(chunk_ns)).cast("bigint")).repartition(*ck)
        w = Window.partitionBy(*ck).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        u = u.withColumn("_asof", F.last("_r", ignorenulls=True).over(w))
        last = u.groupBy(*ck).agg(F.max_by("_r", F.when(F.col("_r").isNotNull(), F.struct(*order))).alias("_l"))
        wc = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
        carry = last.select(*ck, F.last("_l", ignorenulls=True).over(wc).alias("_k"))
        u = null_safe_join(u, carry, ck, "left").withColumn("_asof", F.coalesce("_asof", "_k"))
    else:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        u = u.withColumn("_asof", F.last("_r", ignorenulls=True).over(w))
    return u.filter(F.col("_side") == 1).select(*keys, "ts", *lcols, F.col("_asof.ts").alias("asof_ts"),
                                               *[F.col(f"_asof.{c}").alias(f"asof_{c}") for c in payload])
