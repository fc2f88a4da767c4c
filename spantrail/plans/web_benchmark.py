"""Scores of web benchmark runs from the timing marks that their pages set.

A run repeats its tests in iterations. Every test sets ``SUITE.TEST-start``, ``-sync-end`` and
``-async-end``. An iteration's score is 1000 over the geometric mean of its suites' times in
milliseconds, and counts only if the iteration ran all tests to their end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spantrail.session import materialize
from spantrail.sources.corpus import Corpus

STEPS = ["start", "sync-end", "async-end"]
MARK = r"^([^.]+)\.(.+)-(start|sync-end|async-end)$"
PAGE = ["trace_id", "pid"]


def iteration_scores(marks: DataFrame, tests: DataFrame | None = None) -> DataFrame:
    """Complete iterations with their score: ``trace_id, pid, iteration, ts, dur, n_suites,
    geomean_ms, score``.

    ``marks`` has ``trace_id, pid, ts, name``; other marks than those of tests, and repeated rows, don't
    matter. An iteration begins whenever the page's first test starts again, finished or not, and is
    numbered from 1. ``tests`` (``suite, test``) are those that an iteration must finish, by default all
    that any page finished.
    """
    part = lambda i: F.regexp_extract("name", MARK, i)
    found = marks.filter(F.col("name").rlike(MARK)).select(*PAGE, "ts", part(1).alias("suite"), part(2).alias("test"), part(3).alias("step")).distinct()
    if tests is None:
        seen = found.groupBy("suite", "test").agg(F.count_distinct("step").alias("n"))
        tests = seen.filter(F.col("n") == len(STEPS))
    tests = materialize(tests.select("suite", "test").distinct())
    found = materialize(found.join(tests, ["suite", "test"]))

    name = F.struct("suite", "test")
    opening = found.filter(F.col("step") == "start").groupBy(*PAGE).agg(F.min_by(name, F.struct("ts", name)).alias("opening"))
    opens = ((F.col("step") == "start") & (name == F.col("opening"))).cast("int")
    numbered = found.join(opening, PAGE).withColumn("opens", opens).withColumn("iteration", F.sum("opens").over(
        Window.partitionBy(*PAGE).orderBy("ts", F.desc("opens")).rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    at = lambda step: F.min(F.when(F.col("step") == step, F.col("ts")))
    ran = numbered.groupBy(*PAGE, "iteration", "suite", "test").agg(*[at(s).alias(s) for s in STEPS])
    ran = ran.filter((F.col("start") <= F.col("sync-end")) & (F.col("sync-end") <= F.col("async-end")))
    suites = ran.groupBy(*PAGE, "iteration", "suite").agg(
        F.count(F.lit(1)).alias("n"), F.min("start").alias("ts"), F.max("async-end").alias("end"),
        (F.sum(F.col("async-end") - F.col("start")) / 1e6).alias("ms"))
    whole = suites.groupBy(*PAGE, "iteration").agg(
        F.sum("n").alias("n"), F.min("ts").alias("ts"), F.max("end").alias("end"), F.count(F.lit(1)).alias("n_suites"),
        F.exp(F.avg(F.log("ms"))).alias("geomean_ms"))
    every = tests.agg(F.count(F.lit(1)).alias("n"))
    return whole.join(every, "n").select(*PAGE, "iteration", "ts", (F.col("end") - F.col("ts")).alias("dur"), "n_suites", "geomean_ms",
                                         (1000 / F.col("geomean_ms")).alias("score"))


def web_benchmark_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score of every complete benchmark iteration in the corpus."""
    return iteration_scores(Corpus(spark, data_dir).timing_marks)
