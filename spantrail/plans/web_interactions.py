"""Page loads and scrolls on one timeline, with the frame rate that was shown meanwhile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spantrail.operators.intervals import DEFAULT_CHUNK_NS, lead_across_chunks, point_in_interval
from spantrail.plans.async_flows import async_slices, page_load_marks
from spantrail.session import materialize
from spantrail.sources.corpus import Corpus

REFRESH_HZ = 60
INTERACTION = ["trace_id", "interaction_seq"]


def presented_frames(events: DataFrame) -> DataFrame:
    """``trace_id, ts, end``: a presented frame is shown until the trace's next one; the last has no end and is left out."""
    shown = events.filter(F.col("ph").isin("i", "I") & (F.col("name") == "frame_presented")).select("trace_id", "ts").distinct()
    return (lead_across_chunks(shown, ["trace_id"], ["ts"], ["ts"], DEFAULT_CHUNK_NS).filter(F.col("next_ts").isNotNull())
            .select("trace_id", "ts", F.col("next_ts").alias("end")))


def frame_rates(interactions: DataFrame, frames: DataFrame) -> DataFrame:
    """Add ``n_frames``, the frames shown wholly during each interaction, and ``fps``.

    Frames shorter than half a refresh period add time but no frame to the rate.
    """
    lasting = interactions.filter(F.col("dur").isNotNull()).select(
        *INTERACTION, F.col("ts").alias("i_ts"), (F.col("ts") + F.col("dur")).alias("i_end"))
    inside = point_in_interval(frames, lasting, ["trace_id"], span=("i_ts", "i_end")).filter(F.col("p.end") <= F.col("i.i_end"))
    length = F.col("p.end") - F.col("p.ts")
    rate = inside.groupBy("i.trace_id", "i.interaction_seq").agg(
        F.count(F.lit(1)).alias("n_frames"),
        (F.count(F.when(length * 2 * REFRESH_HZ >= 1_000_000_000, 1)) * 1e9 / F.sum(length)).alias("fps"))
    return interactions.join(rate, INTERACTION, "left").withColumn("n_frames", F.coalesce("n_frames", F.lit(0)))


def web_interaction_frame_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page loads, up to their largest or else first content, and scrolls, each with its frame rate."""
    events = Corpus(spark, data_dir).trace_events
    columns = ["pid", "ts", "dur"]
    loads = page_load_marks(spark, data_dir).select(
        "trace_id", F.col("begin_seq").alias("interaction_seq"), F.lit("PageLoad").alias("type"), "pid", "ts", F.coalesce("lcp", "fcp").alias("dur"))
    scrolls = async_slices(events).filter(F.col("name") == "ScrollUpdate").select(
        "trace_id", F.col("begin_seq").alias("interaction_seq"), F.lit("Scroll").alias("type"), "pid", "ts",
        F.when(F.col("dur") >= 0, F.col("dur")).alias("dur"))
    return frame_rates(materialize(loads.unionByName(scrolls)), presented_frames(events)).select(
        *INTERACTION, "type", *columns, "n_frames", "fps")
