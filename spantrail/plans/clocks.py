"""Trace time on other clocks.

A recording notes now and then what other clocks read. Between two readings a clock is taken to run
at the trace's own pace, but never past the later reading, so a clock that was set back or drifts
gives times that do not run ahead of what was read. Before the first reading its value holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spantrail.operators.intervals import DEFAULT_KEY_CHUNK_NS, asof_backward
from spantrail.plans.slices import slices_of
from spantrail.sources.corpus import Corpus

CLOCKS = ["realtime", "monotonic"]
BEFORE_ALL = -(2 ** 62)


def clock_states(snapshots: DataFrame, clocks: list[str]) -> DataFrame:
    """What is known of every clock from each reading on: ``trace_id, ts`` and, for each clock, a
    struct of its latest reading (``at, value``) and the next reading's value (``limit``).

    The first row of a trace stands before all time; its readings have a null ``at``.
    """
    keys = ["trace_id", "clock"]
    once = snapshots.filter(F.col("clock").isin(clocks)).groupBy(*keys, "ts").agg(F.min("clock_value").alias("value"))
    by_time = Window.partitionBy(*keys).orderBy("ts")
    seen = once.select(*keys, "ts", F.struct(F.col("ts").alias("at"), "value", F.lead("value").over(by_time).alias("limit")).alias("r"))
    first = once.groupBy(*keys).agg(F.min_by("value", "ts").alias("value")).select(
        *keys, F.lit(BEFORE_ALL).alias("ts"), F.struct(F.lit(None).cast("bigint").alias("at"), "value", F.lit(None).cast("bigint").alias("limit")).alias("r"))
    rows = seen.unionByName(first).groupBy("trace_id", "ts").agg(
        *[F.max(F.when(F.col("clock") == c, F.col("r"))).alias(c) for c in clocks])
    so_far = Window.partitionBy("trace_id").orderBy("ts")
    return rows.select("trace_id", "ts", *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in clocks])


def _converted(ts: Column, reading: Column) -> Column:
    ahead = reading["value"] + ts - reading["at"]
    return F.when(reading["at"].isNull() | (reading["at"] == ts), reading["value"]).otherwise(F.least(ahead, reading["limit"]))


def convert_times(rows: DataFrame, snapshots: DataFrame, row_id: str, clocks: list[str] | None = None) -> DataFrame:
    """Add a column for each of ``clocks`` to ``rows`` (``trace_id, ts`` and a unique ``row_id`` per
    trace): ``ts`` on that clock, null if the trace has no reading of it.

    The lookup runs per trace and minute, so a trace with most of the rows is many tasks.
    """
    clocks = clocks or CLOCKS
    found = asof_backward(rows, clock_states(snapshots, clocks), ["trace_id"], clocks, [row_id], setting_ns=DEFAULT_KEY_CHUNK_NS)
    return found.select(*rows.columns, *[_converted(F.col("ts"), F.col(f"asof_{c}")).alias(c) for c in clocks])


def utc_text(ns: Column) -> Column:
    """Nanoseconds since 1970 as ``YYYY-MM-DDTHH:MM:SS.nnnnnnnnn`` in UTC, whatever the session's zone."""
    seconds = F.floor(ns / F.lit(1_000_000_000).cast("decimal(10,0)")).cast("bigint")
    days = F.floor(seconds / F.lit(86_400)).cast("int")
    of_day = seconds - days.cast("bigint") * 86_400
    date = F.date_add(F.lit("1970-01-01").cast("date"), days).cast("string")
    return F.when(ns.isNotNull(), F.format_string(
        "%sT%02d:%02d:%02d.%09d", date, F.floor(of_day / 3600), F.pmod(F.floor(of_day / 60), F.lit(60)), F.pmod(of_day, F.lit(60)),
        F.pmod(ns, F.lit(1_000_000_000))))


def slice_clock_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """When every slice began by the wall clock and the monotonic clock, to compare recordings of
    different devices."""
    c = Corpus(spark, data_dir)
    times = convert_times(slices_of(c).select("trace_id", "slice_seq", "ts"), c.clock_snapshots, "slice_seq")
    return times.withColumn("realtime_text", utc_text(F.col("realtime")))
