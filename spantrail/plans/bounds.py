"""Trace bounds: the first and last timestamp seen in each trace.

Bounds close open intervals (a last counter value, a thread state never left) and anchor
fixed-width buckets. They are a per-trace aggregate, so the result has one small row per trace;
it is materialized once per job, and joins against it are left to adaptive execution, which
broadcasts it when its measured size is small and shuffles otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spantrail.session import materialize
from spantrail.sources.corpus import Corpus


def trace_bounds(corpus: Corpus) -> DataFrame:
    """``trace_id, start_ts, end_ts`` over scheduler events, counter samples and trace events
    (their ``ts`` and ``ts + dur``, metadata records excluded)."""
    ev = corpus.trace_events.filter(F.col("ph") != "M").select(
        "trace_id", F.col("ts").alias("lo"), F.greatest(F.col("ts"), F.col("ts") + F.col("dur")).alias("hi"))
    sched = corpus.sched_events.select("trace_id", F.col("ts").alias("lo"), F.col("ts").alias("hi"))
    ctr = corpus.counter_samples.select("trace_id", F.col("ts").alias("lo"), F.col("ts").alias("hi"))
    parts = [df.groupBy("trace_id").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")) for df in (ev, sched, ctr)]
    bounds = (reduce(lambda a, b: a.unionByName(b), parts)
              .groupBy("trace_id").agg(F.min("lo").alias("start_ts"), F.max("hi").alias("end_ts")))
    # One small row per trace, used by many joins of one job: computed once.
    return materialize(bounds)


def close_open(df: DataFrame, bounds: DataFrame, ts: str = "ts", dur: str = "dur", end: str = "end") -> DataFrame:
    """Add ``end``: ``ts + dur``, or the trace's end for an open interval (``dur = -1``)."""
    return (df.join(bounds.select("trace_id", F.col("end_ts").alias("_trace_end")), "trace_id", "left")
            .withColumn(end, F.when(F.col(dur) >= 0, F.col(ts) + F.col(dur))
                        .otherwise(F.greatest(F.col("_trace_end"), F.col(ts))))
            .drop("_trace_end"))
