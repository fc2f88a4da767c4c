"""Counter tracks and the analyses built on them (frequency, idle, power, memory, screen).

A counter track is ``(trace_id, name, cpu, pid)`` with nulls equal. Samples are a step function:
a value holds from its sample until the next one. ``leading_intervals`` turns samples into value
intervals; most reports below are a join or an aggregate over those intervals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spantrail.operators.intervals import (chunk_ns_for, interval_join, lag_across_chunks, lead_across_chunks,
                                           point_in_interval, sweep_segments)
from spantrail.plans.bounds import trace_bounds
from spantrail.sources.corpus import Corpus

TRACK = ["trace_id", "name", "cpu", "pid"]
ACTIVE_IDLE_VALUE = 4294967295.0


def import_counters(samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate samples. Returns ``(counters, quarantine)``.

    ``counters``: one row per distinct good ``(trace_id, name, cpu, pid, ts, value)`` with
    ``n_repeats``. ``quarantine``: bad samples with a ``reason`` (null value, NaN, or a negative
    memory size); they never reach the counter table.
    """
    reason = (F.when(F.col("value").isNull(), "null value")
              .when(F.isnan("value"), "nan value")
              .when(F.col("name").startswith("mem.") & (F.col("value") < 0), "negative memory size"))
    tagged = samples.withColumn("reason", reason)
    counters = (tagged.filter(F.col("reason").isNull())
                .groupBy(*TRACK, "ts", "value").agg(F.count(F.lit(1)).alias("n_repeats"))
                .select(*TRACK, "ts", "value", "n_repeats"))
    quarantine = tagged.filter(F.col("reason").isNotNull())
    return counters, quarantine


def counter_track_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good counter samples, repeated rows collapsed with their count."""
    return import_counters(Corpus(spark, data_dir).counter_samples)[0]


def write_counters(counters: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store the counter table partitioned by trace, sorted by track and time within files."""
    (counters.repartition("trace_id").sortWithinPartitions(*TRACK, "ts")
     .write.mode(mode).partitionBy("trace_id").parquet(path))


def leading_intervals(counters: DataFrame, bounds: DataFrame) -> DataFrame:
    """Value intervals per track with repeats collapsed.

    At equal ``ts`` the largest value counts; a sample equal to the previous kept value is
    dropped. Each kept sample lasts until the next kept one; the last runs to the trace end.
    Columns ``TRACK, ts, dur, value, next_value, delta_value``.
    """
    chunk_ns = counter_chunk_ns(counters)
    if chunk_ns:
        return _leading_intervals_chunked(counters, bounds, chunk_ns)
    per_ts = (counters.repartition(*TRACK).groupBy(*TRACK, "ts").agg(F.max("value").alias("value")))
    w = Window.partitionBy(*TRACK).orderBy("ts")
    kept = per_ts.withColumn("_prev", F.lag("value").over(w)).filter(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("value")))
    iv = kept.select(*TRACK, "ts", "value", F.lead("ts").over(w).alias("_next_ts"),
                     F.lead("value").over(w).alias("next_value"),
                     (F.col("value") - F.lag("value").over(w)).alias("delta_value"))
    iv = iv.join(bounds.select("trace_id", "end_ts"), "trace_id", "left")
    return iv.select(*TRACK, "ts",
                     F.greatest(F.coalesce(F.col("_next_ts"), F.col("end_ts")) - F.col("ts"), F.lit(0))
                     .cast("bigint").alias("dur"),
                     "value", "next_value", "delta_value")


def counter_chunk_ns(df: DataFrame) -> int | None:
    """Chunk length for per-track counter windows (``spantrail.counters.chunkSeconds`` or the
    size rule)."""
    return chunk_ns_for(df, "spantrail.counters.chunkSeconds")


def _leading_intervals_chunked(counters: DataFrame, bounds: DataFrame, chunk_ns: int) -> DataFrame:
    """:func:`leading_intervals` with every window per ``(track, time chunk)``; neighbours across
    chunk borders come from per-chunk summaries."""
    chunk = F.floor(F.col("ts") / F.lit(chunk_ns)).cast("bigint")
    per_ts = (counters.withColumn("_c", chunk).repartition(*TRACK, "_c")
              .groupBy(*TRACK, "_c", "ts").agg(F.max("value").alias("value")).drop("_c"))
    prev = lag_across_chunks(per_ts, TRACK, ["ts"], ["value"], chunk_ns, partitioned=True)
    kept = prev.filter(F.col("prev_value").isNull() | (F.col("prev_value") != F.col("value"))).select(
        *TRACK, "ts", "value")
    kept = lag_across_chunks(kept, TRACK, ["ts"], ["value"], chunk_ns, partitioned=True)
    kept = lead_across_chunks(kept, TRACK, ["ts"], ["ts", "value"], chunk_ns, partitioned=True)
    iv = kept.join(bounds.select("trace_id", "end_ts"), "trace_id", "left")
    return iv.select(*TRACK, "ts",
                     F.greatest(F.coalesce(F.col("next_ts"), F.col("end_ts")) - F.col("ts"), F.lit(0))
                     .cast("bigint").alias("dur"),
                     "value", F.col("next_value"), (F.col("value") - F.col("prev_value")).alias("delta_value"))


def _intervals(c: Corpus, name: str | None = None) -> DataFrame:
    counters = import_counters(c.counter_samples)[0]
    if name is not None:
        counters = counters.filter(F.col("name") == name)
    return leading_intervals(counters, trace_bounds(c))


def counter_leading_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value intervals of every counter track."""
    return _intervals(Corpus(spark, data_dir))


def cluster_of(cpu):
    """CPU cluster by position: 0-3 little, 4-5 mid, 6-7 big (cpu mod 8)."""
    m = F.pmod(cpu, F.lit(8))
    return F.when(m < 4, "little").when(m < 6, "mid").otherwise("big")


def cpu_frequency_residency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of time each CPU spent at each frequency."""
    iv = _intervals(Corpus(spark, data_dir), "cpufreq")
    per = iv.groupBy("trace_id", "cpu", F.col("value").cast("bigint").alias("freq_khz")).agg(
        F.sum("dur").alias("dur"))
    tot = F.sum("dur").over(Window.partitionBy("trace_id", "cpu"))
    return per.select("trace_id", "cpu", cluster_of(F.col("cpu")).alias("cluster"), "freq_khz",
                      F.col("dur").cast("bigint").alias("dur"),
                      F.when(tot > 0, 100.0 * F.col("dur") / tot).alias("pct"))


def gpu_frequency_residency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of trace time the GPU spent at each frequency."""
    iv = _intervals(Corpus(spark, data_dir), "gpufreq")
    per = iv.groupBy("trace_id", F.col("value").alias("freq_hz")).agg(F.sum("dur").alias("dur"))
    tot = F.sum("dur").over(Window.partitionBy("trace_id"))
    return per.select("trace_id", "freq_hz", F.col("dur").cast("bigint").alias("dur"),
                      F.when(tot > 0, 100.0 * F.col("dur") / tot).alias("pct"))


def idle_intervals(c: Corpus, bounds: DataFrame) -> DataFrame:
    """Per CPU, every cpuidle sample to the next sample of that CPU or the trace end.

    Columns ``trace_id, cpu, ts, end, value``; samples with a null value end the previous
    interval but start none. Identical records count once.
    """
    s = (c.counter_samples.filter(F.col("name") == "cpuidle").select("trace_id", "cpu", "ts", "value")
         .repartition("trace_id", "cpu").dropDuplicates())
    w = Window.partitionBy("trace_id", "cpu").orderBy("ts", "value")
    s = s.withColumn("_next", F.lead("ts").over(w)).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    return (s.join(bounds.select("trace_id", "end_ts"), "trace_id", "left")
            .select("trace_id", "cpu", "ts", F.greatest(F.coalesce("_next", "end_ts"), F.col("ts")).alias("end"),
                    "value"))


def cpu_idle_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CPU and idle state: number of idle intervals, their total and mean time, and the
    share of trace duration."""
    c = Corpus(spark, data_dir)
    bounds = trace_bounds(c)
    iv = idle_intervals(c, bounds).filter(F.col("value") != ACTIVE_IDLE_VALUE)
    per = iv.groupBy("trace_id", "cpu", (F.col("value") + 1).cast("bigint").alias("idle_state")).agg(
        F.count(F.lit(1)).alias("count"), F.sum(F.col("end") - F.col("ts")).alias("time"))
    return (per.join(bounds, "trace_id", "left")
            .select("trace_id", "cpu", "idle_state", "count", F.col("time").cast("bigint").alias("time"),
                    F.when(F.col("end_ts") > F.col("start_ts"),
                           100.0 * F.col("time") / (F.col("end_ts") - F.col("start_ts"))).alias("pct"),
                    (F.col("time") / F.col("count")).alias("avg_dur")))


def frequency_idle_timeline(c: Corpus, bounds: DataFrame) -> DataFrame:
    """Outer span join of each CPU's frequency and idle intervals: ``trace_id, cpu, ts, dur,
    freq_khz, idle`` for every piece covered by either, idle ``-1`` meaning active."""
    counters = import_counters(c.counter_samples)[0].filter(F.col("name") == "cpufreq")
    freq = (leading_intervals(counters, bounds)
            .select("trace_id", "cpu", "ts", (F.col("ts") + F.col("dur")).alias("end"),
                    F.col("value").cast("bigint").alias("value"))
            .filter(F.col("end") > F.col("ts")))
    idle = (idle_intervals(c, bounds)
            .select("trace_id", "cpu", "ts", "end",
                    F.when(F.col("value") == ACTIVE_IDLE_VALUE, F.lit(-1)).otherwise(F.col("value"))
                    .cast("bigint").alias("value"))
            .filter(F.col("end") > F.col("ts")))
    seg = sweep_segments({"freq_khz": freq, "idle": idle}, ["trace_id", "cpu"])
    return seg.select("trace_id", "cpu", "ts", (F.col("end") - F.col("ts")).alias("dur"), "freq_khz", "idle")


def cpu_frequency_idle_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined frequency and idle-state timeline of each CPU."""
    c = Corpus(spark, data_dir)
    return frequency_idle_timeline(c, trace_bounds(c))


def piece_power(pieces: DataFrame, traces: DataFrame, curves: DataFrame) -> DataFrame:
    """Pieces of known frequency (``trace_id, cpu, ts, dur``) with the ``power_mw`` that the device's
    curve gives for it, null without a match.

    The curves table is a fixed per-device reference table, so it is broadcast after removing
    copies of a row.
    """
    curve = F.broadcast(curves.dropDuplicates(["device", "cluster", "freq_khz", "idle_state"])
                        .select("device", "cluster", "freq_khz", F.col("idle_state").cast("bigint").alias("idle_state"),
                                "power_mw"))
    p = (pieces.filter(F.col("freq_khz").isNotNull())
         .join(traces.select("trace_id", "device"), "trace_id", "left")
         .select("trace_id", "cpu", "ts", "dur", "freq_khz", "device", cluster_of(F.col("cpu")).alias("cluster"),
                 F.coalesce(F.col("idle"), F.lit(-1)).cast("bigint").alias("idle_state")))
    return p.join(curve, ["device", "cluster", "freq_khz", "idle_state"], "left").select(
        "trace_id", "cpu", "ts", "dur", "power_mw")


def power_estimate(pieces: DataFrame, traces: DataFrame, curves: DataFrame) -> DataFrame:
    """Mean CPU power per trace and CPU from frequency/idle pieces looked up in power curves;
    pieces without a matching curve row are counted in ``unmatched``."""
    matched = F.col("power_mw").isNotNull()
    out = piece_power(pieces, traces, curves).groupBy("trace_id", "cpu").agg(
        F.sum(F.when(matched, F.col("power_mw") * F.col("dur"))).alias("_e"),
        F.sum(F.when(matched, F.col("dur")).otherwise(0)).alias("covered"),
        F.sum(F.when(~matched, F.col("dur")).otherwise(0)).alias("unmatched"))
    return out.select("trace_id", "cpu", F.coalesce(F.col("_e") / 1e9, F.lit(0.0)).alias("energy_mws"),
                      F.col("covered").cast("bigint"),
                      F.when(F.col("covered") > 0, F.col("_e") / F.col("covered")).alias("mean_mw"),
                      F.col("unmatched").cast("bigint"))


def power_estimate_by_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated mean CPU power per trace and CPU from device power curves."""
    c = Corpus(spark, data_dir)
    return power_estimate(frequency_idle_timeline(c, trace_bounds(c)), c.traces, c.power_curves)


def power_rail_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power per rail interval from cumulative energy counters, and the rail's mean power."""
    c = Corpus(spark, data_dir)
    rails = (import_counters(c.counter_samples)[0].filter(F.col("name").startswith("power.rails."))
             .repartition("trace_id", "name").groupBy("trace_id", "name", "ts").agg(F.max("value").alias("value")))
    w = Window.partitionBy("trace_id", "name").orderBy("ts")
    iv = (rails.select("trace_id", "name", "ts", "value", F.lead("ts").over(w).alias("_nts"),
                       F.lead("value").over(w).alias("_nv"))
          .filter(F.col("_nts").isNotNull())
          .select("trace_id", F.expr("substring(name, 13)").alias("rail"), "ts",
                  (F.col("_nts") - F.col("ts")).alias("dur"), (F.col("_nv") - F.col("value")).alias("energy_uws")))
    wr = Window.partitionBy("trace_id", "rail")
    return iv.select("trace_id", "rail", "ts", "dur", "energy_uws",
                     (1e6 * F.col("energy_uws") / F.col("dur")).alias("power_mw"),
                     (1e6 * F.sum("energy_uws").over(wr) / F.sum("dur").over(wr)).alias("mean_mw"))


def downsample_counters(counters: DataFrame, windows: DataFrame, step: int = 10_000_000) -> DataFrame:
    """Per track and display bucket: min, max, last value and its time.

    ``windows`` has ``trace_id, start, end``. Bucket 0 also covers the last sample before
    ``start``, unless one lies at ``start``. Empty buckets give no row.
    """
    s = counters.join(windows, "trace_id")
    inside = s.filter(F.col("ts") >= F.col("start")).withColumn(
        "bucket", F.floor((F.col("ts") - F.col("start")) / step).cast("bigint")).filter(
        F.col("start") + F.col("bucket") * step < F.col("end"))
    before = (s.filter(F.col("ts") <= F.col("start"))
              .groupBy(*TRACK, "start").agg(F.max(F.struct("ts", "value")).alias("_x"))
              .filter(F.col("_x.ts") < F.col("start"))
              .select(*TRACK, "_x.ts", "_x.value", F.lit(0).cast("bigint").alias("bucket")))
    allc = inside.select(*TRACK, "ts", "value", "bucket").unionByName(before)
    out = allc.groupBy(*TRACK, "bucket").agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.max_by(F.struct("ts", "value"), F.struct("ts", "value")).alias("_last"))
    return out.select(*TRACK, "bucket", "min_value", "max_value", F.col("_last.value").alias("last_value"),
                      F.col("_last.ts").alias("last_ts"))


def counter_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters summarised per 10 ms display bucket over each trace's bounds."""
    c = Corpus(spark, data_dir)
    windows = trace_bounds(c).select("trace_id", F.col("start_ts").alias("start"), F.col("end_ts").alias("end"))
    return downsample_counters(import_counters(c.counter_samples)[0], windows)


def window_stats(counters: DataFrame, windows: DataFrame) -> DataFrame:
    """First, last, change, rate and mean of each track inside ``[start, end)`` per trace."""
    s = counters.join(windows, "trace_id").filter((F.col("ts") >= F.col("start")) & (F.col("ts") < F.col("end")))
    k = F.struct("ts", "value")
    g = s.groupBy(*TRACK).agg(F.min_by(k, k).alias("_f"), F.max_by(k, k).alias("_l"),
                              F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("n"))
    delta = F.col("_l.value") - F.col("_f.value")
    return g.select(*TRACK, F.col("_f.value").alias("first_value"), F.col("_l.value").alias("last_value"),
                    delta.alias("delta"),
                    F.when(F.col("_l.ts") != F.col("_f.ts"), delta * 1e9 / (F.col("_l.ts") - F.col("_f.ts")))
                    .alias("rate_per_s"), "mean_value", "n")


def counter_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter statistics over each trace's whole time range."""
    c = Corpus(spark, data_dir)
    windows = trace_bounds(c).select("trace_id", F.col("start_ts").alias("start"), F.col("end_ts").alias("end"))
    return window_stats(import_counters(c.counter_samples)[0], windows)


def screen_intervals(c: Corpus, bounds: DataFrame) -> DataFrame:
    """Screen on/off/unknown intervals tiling each trace's ``[start_ts, end_ts]``."""
    iv = _intervals(c, "screen_state").select("trace_id", "ts", "dur", "value")
    label = F.when(F.col("value") == 1, "off").when(F.col("value") == 2, "on").otherwise("unknown")
    first = iv.groupBy("trace_id").agg(F.min("ts").alias("_first"))
    b = bounds.filter(F.col("start_ts").isNotNull()).join(first, "trace_id", "left")
    lead_gap = b.select("trace_id", F.col("start_ts").alias("ts"),
                        (F.coalesce(F.col("_first"), F.col("end_ts")) - F.col("start_ts")).alias("dur"),
                        F.lit("unknown").alias("screen"))
    rows = iv.select("trace_id", "ts", "dur", label.alias("screen")).unionByName(lead_gap)
    return rows.filter(F.col("dur") > 0)


def device_state_fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen-state intervals covering each whole trace, unknown where no sample exists."""
    c = Corpus(spark, data_dir)
    return screen_intervals(c, trace_bounds(c))


def battery_by_screen(c: Corpus, bounds: DataFrame) -> DataFrame:
    """Battery charge drop, mean current and voltage per trace and screen state."""
    # The intervals tile [start_ts, end_ts]; the last one also holds a sample at the trace end.
    screen = (screen_intervals(c, bounds).join(bounds.select("trace_id", "end_ts"), "trace_id")
              .withColumn("end", F.col("ts") + F.col("dur") + F.when(F.col("ts") + F.col("dur") == F.col("end_ts"), 1)
                          .otherwise(0))
              .drop("end_ts"))
    batt = (import_counters(c.counter_samples)[0]
            .filter(F.col("name").isin("batt.charge_uah", "batt.current_ua", "batt.voltage_uv"))
            .select("trace_id", F.col("name").alias("bname"), F.col("ts").alias("sts"), "value"))
    # Screen intervals of a trace are disjoint, so each sample lies in at most one of them.
    j = point_in_interval(batt, screen.select("trace_id", F.col("ts").alias("its"), "end", "screen"),
                          ["trace_id"], point_ts="sts", span=("its", "end"), bin_ns=60_000_000_000)
    j = j.select("p.trace_id", "p.bname", "p.sts", "p.value", "i.its", "i.screen")
    charge = F.col("bname") == "batt.charge_uah"
    per_iv = j.groupBy("trace_id", "screen", "its").agg(
        F.count(F.when(charge, 1)).alias("_nc"),
        F.min_by(F.when(charge, F.col("value")), F.when(charge, F.struct("sts", "value"))).alias("_fc"),
        F.max_by(F.when(charge, F.col("value")), F.when(charge, F.struct("sts", "value"))).alias("_lc"),
        F.sum(F.when(F.col("bname") == "batt.current_ua", F.col("value"))).alias("_si"),
        F.count(F.when(F.col("bname") == "batt.current_ua", 1)).alias("_ni"),
        F.sum(F.when(F.col("bname") == "batt.voltage_uv", F.col("value"))).alias("_sv"),
        F.count(F.when(F.col("bname") == "batt.voltage_uv", 1)).alias("_nv"))
    agg = per_iv.groupBy("trace_id", "screen").agg(
        F.sum(F.when(F.col("_nc") >= 2, F.col("_fc") - F.col("_lc"))).alias("charge_drop_uah"),
        (F.sum("_si") / F.sum("_ni")).alias("mean_current_ua"),
        (F.sum("_sv") / F.sum("_nv")).alias("mean_voltage_uv"))
    time = screen.groupBy("trace_id", "screen").agg(F.sum("dur").alias("time"))
    out = agg.join(time, ["trace_id", "screen"])
    return out.select("trace_id", "screen", F.col("time").cast("bigint"), "charge_drop_uah", "mean_current_ua",
                      "mean_voltage_uv",
                      F.when(F.col("time") > 0, F.col("charge_drop_uah") * 3.6e12 / F.col("time")).alias("drain_ua"))


def battery_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battery charge drop, mean current and voltage per trace and screen state."""
    c = Corpus(spark, data_dir)
    return battery_by_screen(c, trace_bounds(c))


def oom_bucket(score):
    return (F.when(score <= -900, "native").when(score < 0, "system").when(score == 0, "foreground")
            .when(score < 900, "visible").otherwise("cached"))


def memory_by_oom_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anonymous memory min, max and time-weighted mean per process and OOM score bucket."""
    c = Corpus(spark, data_dir)
    bounds = trace_bounds(c)
    counters = import_counters(c.counter_samples)[0]
    score = (leading_intervals(counters.filter(F.col("name") == "oom_score_adj"), bounds)
             .select("trace_id", "pid", "ts", (F.col("ts") + F.col("dur")).alias("end"),
                     oom_bucket(F.col("value")).alias("bucket")))
    anon = (leading_intervals(counters.filter(F.col("name") == "mem.rss.anon"), bounds)
            .select("trace_id", "pid", "ts", (F.col("ts") + F.col("dur")).alias("end"), "value"))
    j = interval_join(score, anon, ["trace_id", "pid"])
    ov = F.col("ov_end") - F.col("ov_ts")
    out = j.groupBy("trace_id", "pid", "bucket").agg(
        F.sum(ov).alias("time"), F.min("value").alias("min_anon"), F.max("value").alias("max_anon"),
        (F.sum(F.col("value") * ov) / F.sum(ov)).alias("mean_anon"))
    return out.select("trace_id", "pid", "bucket", F.col("time").cast("bigint"), "min_anon", "max_anon", "mean_anon")


RSS_PARTS = {"mem.rss.anon": "anon", "mem.rss.file": "file", "mem.rss.shmem": "shmem", "mem.swap": "swap"}


def rss_timeline(counters: DataFrame) -> DataFrame:
    """Per process, total resident memory at every sample time and its running peak."""
    s = counters.filter(F.col("name").isin(*RSS_PARTS)).repartition("trace_id", "pid")
    part = F.col("name")
    per_ts = s.groupBy("trace_id", "pid", "ts").agg(
        *[F.max(F.when(part == n, F.col("value"))).alias(a) for n, a in RSS_PARTS.items()])
    w = Window.partitionBy("trace_id", "pid").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = per_ts.select("trace_id", "pid", "ts",
                           *[F.last(a, ignorenulls=True).over(w).alias(a) for a in RSS_PARTS.values()])
    three = [F.col("anon"), F.col("file"), F.col("shmem")]
    rss = F.when(F.col("anon").isNotNull() | F.col("file").isNotNull() | F.col("shmem").isNotNull(),
                 sum(F.coalesce(x, F.lit(0.0)) for x in three))
    filled = filled.withColumn("rss", rss)
    filled = filled.withColumn("rss_swap", F.when(F.col("rss").isNotNull() | F.col("swap").isNotNull(),
                                                  F.coalesce("rss", F.lit(0.0)) + F.coalesce("swap", F.lit(0.0))))
    return filled.withColumn("peak_rss", F.max("rss").over(w))


def rss_timeline_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per process, a timeline of total resident memory and its running peak."""
    return rss_timeline(import_counters(Corpus(spark, data_dir).counter_samples)[0])


def rss_max_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest rise of each process's resident memory above its earlier minimum."""
    c = Corpus(spark, data_dir)
    tl = rss_timeline(import_counters(c.counter_samples)[0]).filter(F.col("rss").isNotNull())
    w = Window.partitionBy("trace_id", "pid").orderBy("ts")
    tl = (tl.withColumn("_next", F.lead("ts").over(w))
          .join(trace_bounds(c).select("trace_id", "end_ts"), "trace_id", "left")
          .withColumn("dur", F.greatest(F.coalesce("_next", "end_ts") - F.col("ts"), F.lit(0)))
          .withColumn("_growth", F.col("rss") - F.min("rss").over(
              w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    g = tl.groupBy("trace_id", "pid").agg(
        F.min("rss").alias("min_rss"), F.max("rss").alias("max_rss"),
        F.greatest(F.max("_growth"), F.lit(0.0)).alias("max_growth"),
        F.sum(F.col("rss") * F.col("dur")).alias("_w"), F.sum("dur").alias("_d"))
    return g.select("trace_id", "pid", "min_rss", "max_rss", "max_growth",
                    F.when(F.col("_d") > 0, F.col("_w") / F.col("_d")).alias("mean_rss"))


# Validated counter samples as SQL over ``counter_samples``.
COUNTER_IMPORT_SQL = """
SELECT trace_id, name, cpu, pid, ts, value, count(*) AS n_repeats
FROM counter_samples
WHERE value IS NOT NULL AND NOT isnan(value) AND NOT (name LIKE 'mem.%' AND value < 0)
GROUP BY trace_id, name, cpu, pid, ts, value
"""

# Rail power per interval as SQL over ``counter_samples``.
POWER_RAIL_SQL = """
WITH good AS (
  SELECT trace_id, name, ts, max(value) AS value FROM counter_samples
  WHERE name LIKE 'power.rails.%' AND value IS NOT NULL AND NOT isnan(value)
  GROUP BY trace_id, name, ts),
iv AS (
  SELECT trace_id, substr(name, 13) AS rail, ts,
         lead(ts) OVER (PARTITION BY trace_id, name ORDER BY ts) - ts AS dur,
         lead(value) OVER (PARTITION BY trace_id, name ORDER BY ts) - value AS energy_uws
  FROM good)
SELECT trace_id, rail, ts, dur, energy_uws, 1e6 * energy_uws / dur AS power_mw,
       1e6 * sum(energy_uws) OVER (PARTITION BY trace_id, rail) / sum(dur) OVER (PARTITION BY trace_id, rail) AS mean_mw
FROM iv WHERE dur IS NOT NULL
"""


def oom_state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often processes moved between OOM score buckets: ``trace_id, from_bucket, to_bucket,
    count``, counting each change of bucket between consecutive collapsed score samples."""
    c = Corpus(spark, data_dir)
    s = import_counters(c.counter_samples)[0].filter(F.col("name") == "oom_score_adj")
    iv = leading_intervals(s, trace_bounds(c)).select("trace_id", "pid", "ts", oom_bucket(F.col("value")).alias("b"))
    w = Window.partitionBy("trace_id", "pid").orderBy("ts")
    t = iv.withColumn("from_bucket", F.lag("b").over(w)).filter(
        F.col("from_bucket").isNotNull() & (F.col("from_bucket") != F.col("b")))
    return t.groupBy("trace_id", "from_bucket", F.col("b").alias("to_bucket")).agg(F.count(F.lit(1)).alias("count"))


def battery_charge_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of the battery charge counter per interval between samples, in microamp-hours per
    second (negative while discharging), with each trace's mean rate over all intervals."""
    c = Corpus(spark, data_dir)
    s = (import_counters(c.counter_samples)[0].filter(F.col("name") == "batt.charge_uah")
         .groupBy("trace_id", "ts").agg(F.max("value").alias("value")))
    w = Window.partitionBy("trace_id").orderBy("ts")
    iv = (s.select("trace_id", "ts", "value", F.lead("ts").over(w).alias("_nts"), F.lead("value").over(w).alias("_nv"))
          .filter(F.col("_nts").isNotNull())
          .select("trace_id", "ts", (F.col("_nts") - F.col("ts")).alias("dur"),
                  (F.col("_nv") - F.col("value")).alias("delta_uah")))
    wt = Window.partitionBy("trace_id")
    return iv.select("trace_id", "ts", "dur", "delta_uah", (F.col("delta_uah") * 1e9 / F.col("dur")).alias("rate_uah_s"),
                     (F.sum("delta_uah").over(wt) * 1e9 / F.sum("dur").over(wt)).alias("mean_rate_uah_s"))


# Trace bounds as SQL over the three timed tables (metadata records excluded).
BOUNDS_SQL = """
bounds AS (
  SELECT trace_id, min(lo) AS start_ts, max(hi) AS end_ts FROM (
    SELECT trace_id, ts AS lo, greatest(ts, ts + coalesce(dur, 0)) AS hi FROM trace_events WHERE ph <> 'M'
    UNION ALL SELECT trace_id, ts, ts FROM sched_events
    UNION ALL SELECT trace_id, ts, ts FROM counter_samples) GROUP BY trace_id)
"""

# Value intervals of every counter track as SQL.
LEADING_INTERVALS_SQL = "WITH " + BOUNDS_SQL + """,
good AS (
  SELECT trace_id, name, cpu, pid, ts, max(value) AS value FROM counter_samples
  WHERE value IS NOT NULL AND NOT isnan(value) AND NOT (name LIKE 'mem.%' AND value < 0)
  GROUP BY trace_id, name, cpu, pid, ts),
kept AS (
  SELECT * FROM (SELECT *, lag(value) OVER (PARTITION BY trace_id, name, cpu, pid ORDER BY ts) AS prev FROM good)
  WHERE prev IS NULL OR prev <> value)
SELECT k.trace_id, name, cpu, pid, ts,
       greatest(coalesce(lead(ts) OVER w, b.end_ts) - ts, 0) AS dur, value,
       lead(value) OVER w AS next_value, value - lag(value) OVER w AS delta_value
FROM kept k JOIN bounds b USING (trace_id)
WINDOW w AS (PARTITION BY k.trace_id, name, cpu, pid ORDER BY ts)
"""

# Idle-state statistics per CPU as SQL.
IDLE_STATS_SQL = "WITH " + BOUNDS_SQL + """,
s AS (SELECT DISTINCT trace_id, cpu, ts, value FROM counter_samples WHERE name = 'cpuidle'),
iv AS (
  SELECT s.trace_id, cpu, ts, value,
         greatest(coalesce(lead(ts) OVER (PARTITION BY s.trace_id, cpu ORDER BY ts, value NULLS FIRST), b.end_ts), ts)
           - ts AS dur
  FROM s JOIN bounds b USING (trace_id))
SELECT iv.trace_id, cpu, CAST(value + 1 AS BIGINT) AS idle_state, count(*) AS count, sum(dur) AS time,
       100.0 * sum(dur) / (any_value(b.end_ts) - any_value(b.start_ts)) AS pct, sum(dur) / count(*) AS avg_dur
FROM iv JOIN bounds b USING (trace_id)
WHERE value IS NOT NULL AND NOT isnan(value) AND value <> 4294967295
GROUP BY iv.trace_id, cpu, CAST(value + 1 AS BIGINT)
"""

# First, last, change, rate and mean of each track over each trace's bounds, as SQL.
WINDOW_STATS_SQL = "WITH " + BOUNDS_SQL + """,
good AS (
  SELECT DISTINCT c.trace_id, name, cpu, pid, ts, value FROM counter_samples c JOIN bounds b USING (trace_id)
  WHERE value IS NOT NULL AND NOT isnan(value) AND NOT (name LIKE 'mem.%' AND value < 0)
    AND ts >= b.start_ts AND ts < b.end_ts),
g AS (
  SELECT trace_id, name, cpu, pid, arg_min(value, struct_pack(a := ts, b := value)) AS first_value,
         arg_max(value, struct_pack(a := ts, b := value)) AS last_value, min(ts) AS t0, max(ts) AS t1,
         avg(value) AS mean_value, count(*) AS n
  FROM good GROUP BY trace_id, name, cpu, pid)
SELECT trace_id, name, cpu, pid, first_value, last_value, last_value - first_value AS delta,
       CASE WHEN t1 <> t0 THEN (last_value - first_value) * 1e9 / (t1 - t0) END AS rate_per_s, mean_value, n
FROM g
"""

# Resident memory timeline per process as SQL.
RSS_TIMELINE_SQL = """
WITH good AS (
  SELECT DISTINCT trace_id, pid, ts, name, value FROM counter_samples
  WHERE name IN ('mem.rss.anon', 'mem.rss.file', 'mem.rss.shmem', 'mem.swap')
    AND value IS NOT NULL AND NOT isnan(value) AND value >= 0),
per_ts AS (
  SELECT trace_id, pid, ts, max(value) FILTER (WHERE name = 'mem.rss.anon') AS a,
         max(value) FILTER (WHERE name = 'mem.rss.file') AS f, max(value) FILTER (WHERE name = 'mem.rss.shmem') AS s,
         max(value) FILTER (WHERE name = 'mem.swap') AS w
  FROM good GROUP BY trace_id, pid, ts),
filled AS (
  SELECT trace_id, pid, ts, last_value(a IGNORE NULLS) OVER w AS anon, last_value(f IGNORE NULLS) OVER w AS file,
         last_value(s IGNORE NULLS) OVER w AS shmem, last_value(w IGNORE NULLS) OVER w AS swap
  FROM per_ts WINDOW w AS (PARTITION BY trace_id, pid ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
r AS (
  SELECT *, CASE WHEN anon IS NOT NULL OR file IS NOT NULL OR shmem IS NOT NULL
                 THEN coalesce(anon, 0) + coalesce(file, 0) + coalesce(shmem, 0) END AS rss FROM filled)
SELECT trace_id, pid, ts, anon, file, shmem, swap, rss,
       CASE WHEN rss IS NOT NULL OR swap IS NOT NULL THEN coalesce(rss, 0) + coalesce(swap, 0) END AS rss_swap,
       max(rss) OVER (PARTITION BY trace_id, pid ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS peak_rss
FROM r
"""
