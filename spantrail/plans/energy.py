"""CPU energy by thread, over whole traces and during app launches.

A thread uses energy while it runs. It also causes some while the CPU idles: a CPU that leaves its
idle state to run a thread spends time in the idle task before and after it, and that time is charged
to the thread that woke the CPU.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spantrail.operators.intervals import interval_join
from spantrail.plans.async_flows import app_startups
from spantrail.plans.bounds import close_open, trace_bounds
from spantrail.plans.counters import ACTIVE_IDLE_VALUE, frequency_idle_timeline, piece_power
from spantrail.plans.sched import sched_runs
from spantrail.session import materialize
from spantrail.sources.corpus import Corpus

CPU = ["trace_id", "cpu"]


def active_stretches(samples: DataFrame, bounds: DataFrame) -> DataFrame:
    """Times between a CPU leaving its idle state and entering one again: ``trace_id, cpu, ts, end``,
    the last closed at the trace's end. ``samples`` are those of the idle counter."""
    by_time = Window.partitionBy(*CPU).orderBy("ts", "value")
    active = F.coalesce(F.col("value") == ACTIVE_IDLE_VALUE, F.lit(False))
    turns = (samples.select(*CPU, "ts", "value").distinct().withColumn("active", active)
             .withColumn("before", F.coalesce(F.lag("active").over(by_time), F.lit(False))).filter("active <> before"))
    ends = turns.withColumn("next", F.lead("ts").over(by_time)).filter("active")
    return ends.join(bounds.select("trace_id", "end_ts"), "trace_id").select(
        *CPU, "ts", F.coalesce("next", "end_ts").alias("end")).filter(F.col("end") > F.col("ts"))


def idle_time_charged(runs: DataFrame, stretches: DataFrame) -> DataFrame:
    """Idle-task time with the thread that woke the CPU: ``trace_id, cpu, ts, end, tid``.

    The first thread to run in an active stretch is charged the idle task's time before it, and all of
    the stretch's idle time if no other thread ran in it.
    """
    parts = materialize(interval_join(stretches.withColumnRenamed("ts", "s_ts").withColumnRenamed("end", "s_end"), runs, CPU,
                                      left_span=("s_ts", "s_end")).select(*CPU, "s_ts", "ov_ts", "ov_end", "tid"))
    busy = parts.filter(F.col("tid") != 0)
    woken = busy.groupBy(*CPU, "s_ts").agg(F.min_by("tid", "ov_ts").alias("woke"), F.min("ov_ts").alias("first"),
                                          (F.min("tid") == F.max("tid")).alias("alone"))
    idle = parts.filter(F.col("tid") == 0).join(woken, [*CPU, "s_ts"])
    return idle.filter(F.col("alone") | (F.col("ov_ts") < F.col("first"))).select(
        *CPU, F.col("ov_ts").alias("ts"), F.col("ov_end").alias("end"), F.col("woke").alias("tid"))


def energy_by_thread(runs: DataFrame, charged: DataFrame, power: DataFrame, windows: DataFrame) -> DataFrame:
    """Energy of every thread over each whole trace (``window_id`` 0) and in each of ``windows``
    (``trace_id, window_id, ts, end``).

    ``runs`` and ``charged`` (``trace_id, cpu, ts, end, tid``) are joined with the CPU's ``power``
    (``trace_id, cpu, ts, end, power_mw``); time without a known power counts for nothing.
    """
    kinds = runs.filter(F.col("tid") != 0).withColumn("active", F.lit(True)).unionByName(charged.withColumn("active", F.lit(False)))
    spent = materialize(interval_join(kinds, power, CPU).select("trace_id", "tid", "active", "power_mw", F.col("ov_ts").alias("ts"), F.col("ov_end").alias("end")))
    whole = spent.select("trace_id", F.lit(0).cast("bigint").alias("window_id"), "tid", "active", "power_mw", (F.col("end") - F.col("ts")).alias("ns"))
    shown = windows.select("trace_id", "window_id", F.col("ts").alias("w_ts"), F.col("end").alias("w_end"))
    inside = interval_join(spent, shown, ["trace_id"], right_span=("w_ts", "w_end")).select(
        "trace_id", "window_id", "tid", "active", "power_mw", (F.col("ov_end") - F.col("ov_ts")).alias("ns"))
    energy = F.col("power_mw") * F.col("ns") / 1e9
    of = lambda active: F.sum(F.when(F.col("active") == active, energy).otherwise(0.0))
    return whole.unionByName(inside).groupBy("trace_id", "window_id", "tid").agg(
        of(True).alias("active_mws"), of(False).alias("idle_exit_mws")).withColumn(
        "total_mws", F.col("active_mws") + F.col("idle_exit_mws"))


def thread_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which threads used the most CPU energy, over each trace and during each app launch."""
    c = Corpus(spark, data_dir)
    bounds = trace_bounds(c)
    end = (F.col("ts") + F.col("dur")).alias("end")
    runs = materialize(close_open(sched_runs(c.sched_events), bounds).filter(F.col("end") > F.col("ts")).select(*CPU, "ts", "end", "tid"))
    stretches = active_stretches(c.counter_samples.filter(F.col("name") == "cpuidle"), bounds)
    power = piece_power(frequency_idle_timeline(c, bounds), c.traces, c.power_curves).filter(
        F.col("power_mw").isNotNull()).select(*CPU, "ts", end, "power_mw")
    launches = app_startups(spark, data_dir).select("trace_id", F.col("startup_id").alias("window_id"), "ts", end)
    return energy_by_thread(runs, idle_time_charged(runs, stretches), power, launches)
