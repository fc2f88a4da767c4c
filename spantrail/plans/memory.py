"""Who held the memory when a trace needed most of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spantrail.operators.intervals import asof_backward, chunked_running_sum
from spantrail.plans.counters import import_counters, rss_timeline
from spantrail.plans.processes import process_lifetimes
from spantrail.session import materialize
from spantrail.sources.corpus import Corpus

PROCESS = ["trace_id", "pid"]


def held_memory(timeline: DataFrame, lifetimes: DataFrame) -> DataFrame:
    """``trace_id, pid, ts, end, rss``: a process holds what its latest row says until its next row, or
    until just after its exit. ``end`` is null where neither follows."""
    rows = timeline.filter(F.col("pid").isNotNull() & F.col("rss").isNotNull())
    until = F.lead("ts").over(Window.partitionBy(*PROCESS).orderBy("ts"))
    # The first exit at or after a row is the latest one before it when time runs backwards.
    rows = rows.select(*PROCESS, until.alias("until"), (-F.col("ts")).alias("ts"), "rss")
    exits = lifetimes.filter(F.col("end_ts").isNotNull()).select(*PROCESS, (-F.col("end_ts")).alias("ts"))
    return asof_backward(rows, exits, PROCESS, [], ["rss"]).select(
        *PROCESS, (-F.col("ts")).alias("ts"), F.least("until", 1 - F.col("asof_ts")).alias("end"), "rss")


def peak_breakdown(timeline: DataFrame, lifetimes: DataFrame) -> DataFrame:
    """Every process that holds memory at the moment of its trace's largest total, the first on ties."""
    held = materialize(held_memory(timeline, lifetimes))
    changes = held.select("trace_id", F.inline(F.array(
        F.struct(F.col("ts").alias("at"), F.col("rss").alias("change"), F.lit(1).alias("sampled")),
        F.struct(F.col("end").alias("at"), (-F.col("rss")).alias("change"), F.lit(0).alias("sampled"))))).filter(F.col("at").isNotNull())
    per_moment = changes.groupBy("trace_id", "at").agg(F.sum("change").alias("change"), F.max("sampled").alias("sampled"))
    totals = chunked_running_sum(per_moment, ["trace_id"], "at", "change", "total").filter(F.col("sampled") == 1)
    peak = totals.groupBy("trace_id").agg(F.max(F.struct("total", (-F.col("at")).alias("back"))).alias("peak")).select(
        "trace_id", (-F.col("peak.back")).alias("peak_ts"), F.col("peak.total").alias("total_rss"))
    there = held.join(peak, "trace_id").filter((F.col("ts") <= F.col("peak_ts")) & (F.col("end").isNull() | (F.col("peak_ts") < F.col("end"))))
    names = lifetimes.select(*PROCESS, "start_ts", "end_ts", "process_name")
    alive = ((F.col("start_ts").isNull() | (F.col("start_ts") <= F.col("peak_ts")))
             & (F.col("end_ts").isNull() | (F.col("peak_ts") <= F.col("end_ts"))))
    name = F.max_by(F.struct("process_name"), F.when(alive, F.coalesce("start_ts", F.lit(-2 ** 63))))["process_name"]
    return (there.join(names, PROCESS, "left").groupBy(*PROCESS, "peak_ts", "rss", "total_rss").agg(name.alias("process_name"))
            .select("trace_id", "peak_ts", "pid", "process_name", "rss", "total_rss",
                    F.when(F.col("total_rss") != 0, F.col("rss") / F.col("total_rss")).alias("share")))


def memory_peak_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which processes held the memory when a trace's total resident memory was highest."""
    c = Corpus(spark, data_dir)
    return peak_breakdown(rss_timeline(import_counters(c.counter_samples)[0]), process_lifetimes(c.process_records))
