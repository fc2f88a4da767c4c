"""Comparisons over the whole corpus: what became slower between OS builds, and where CPU time goes.

A file that was registered twice counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spantrail.functions.text import normalize_name
from spantrail.operators.aggregates import exact_percentiles
from spantrail.operators.intervals import null_safe_join
from spantrail.plans.corpus_reports import manifest
from spantrail.plans.profiles import labelled, symbolize
from spantrail.plans.slices import slices_of
from spantrail.session import materialize
from spantrail.sources.corpus import Corpus


def regressions(slices: DataFrame, traces: DataFrame) -> DataFrame:
    """Median slice durations per device, OS build and normalized name, each beside the latest earlier
    build of the device that has slices of that name. ``traces`` are manifest rows."""
    of = ["device", "os_build"]
    traces = traces.filter(F.col("duplicate_of").isNull() & F.col("device").isNotNull() & F.col("os_build").isNotNull())
    builds = traces.groupBy(*of).agg(F.min("recorded_at").alias("first_recorded"))
    named = (slices.filter((F.col("dur") >= 0) & F.col("name").isNotNull())
             .select("trace_id", "dur", normalize_name("name", 3).alias("norm")).join(traces.select("trace_id", *of), "trace_id"))
    medians = exact_percentiles(named, [*of, "norm"], "dur", {"p50": 0.5}, count="n")
    before = Window.partitionBy("device", "norm").orderBy("first_recorded", "os_build")
    seen = medians.join(builds, of)
    earlier = {"prev_build": "os_build", "n_prev": "n", "p50_prev": "p50"}
    return (seen.select("*", *[F.lag(c).over(before).alias(name) for name, c in earlier.items()])
            .filter(F.col("prev_build").isNotNull())
            .select(*of, "norm", "prev_build", "n", "n_prev", "p50", "p50_prev",
                    F.when(F.col("p50_prev") != 0, F.col("p50") / F.col("p50_prev") - 1).alias("change")))


def build_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which operations became slower from one OS build to the next on the same device model."""
    c = Corpus(spark, data_dir)
    return regressions(slices_of(c), manifest(c.traces))


def hot_functions(samples: DataFrame, symbols: DataFrame, traces: DataFrame) -> DataFrame:
    """Samples in which each function is innermost (``self_samples``) or takes part, per OS build.

    Samples are first counted per distinct stack of a trace, so frames are unfolded once for each
    stack. Frames without a name take that of the symbol that holds their address, where one does.
    """
    traces = traces.filter(F.col("duplicate_of").isNull()).select("trace_id", "os_build")
    cpu = samples.filter((F.col("kind") == "cpu") & (F.size("frames") > 0)).join(traces, "trace_id")
    stacks = materialize(cpu.groupBy("trace_id", "os_build", "frames", "mappings", "rel_pcs").agg(F.count(F.lit(1)).alias("n"))
                         .withColumn("stack", F.monotonically_increasing_id()))
    owner = ["stack", "trace_id", "os_build", "n"]
    frames = labelled(stacks).select(*owner, (F.size("frames") - 1).alias("last"),
                                     F.posexplode(F.arrays_zip("frames", "labels", "mappings", "rel_pcs")).alias("at", "f"))
    frames = frames.select(*owner, (F.col("at") == F.col("last")).alias("innermost"), F.col("f.frames").alias("function"),
                           F.col("f.labels").alias("label"), F.col("f.mappings").alias("mapping"), F.col("f.rel_pcs").alias("rel_pc"))
    found = symbolize(stacks, symbols).filter(F.col("function_name").isNotNull()).select("mapping", "rel_pc", "function_name")
    unnamed = frames.filter(F.col("function").isNull()).join(found, ["mapping", "rel_pc"], "left").withColumn(
        "function", F.coalesce("function_name", "label"))
    columns = [*owner, "innermost", "function"]
    every = frames.filter(F.col("function").isNotNull()).select(*columns).unionByName(unnamed.select(*columns))
    once = every.groupBy(*owner, "function").agg(F.max("innermost").alias("innermost"))
    by_trace = once.groupBy("os_build", "function", "trace_id").agg(
        F.sum(F.when(F.col("innermost"), F.col("n")).otherwise(0)).alias("self_samples"), F.sum("n").alias("total_samples"))
    by_build = by_trace.groupBy("os_build", "function").agg(
        F.sum("self_samples").alias("self_samples"), F.sum("total_samples").alias("total_samples"), F.count(F.lit(1)).alias("n_traces"))
    samples_of = stacks.groupBy("os_build").agg(F.sum("n").alias("samples"))
    return null_safe_join(by_build, samples_of, ["os_build"]).select(
        "os_build", "function", "self_samples", "total_samples", "n_traces", (F.col("self_samples") / F.col("samples")).alias("self_share"))


def fleet_hot_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which functions take the most CPU across the whole corpus, per OS build."""
    c = Corpus(spark, data_dir)
    return hot_functions(c.profile_samples, c.symbols, manifest(c.traces))
