"""Network traffic: when interfaces were active, and for which apps.

A network interface stays powered for a while after its last packet, so packets that follow each
other closely form one session that ends an idle time after the last of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spantrail.operators.intervals import merge_intervals, null_safe_join
from spantrail.plans.processes import process_metadata
from spantrail.sources.corpus import Corpus

IDLE_NS = 10_000_000_000


def sessions(packets: DataFrame, keys: list[str], idle: int = IDLE_NS) -> DataFrame:
    """Sessions of the packets with equal ``keys``: ``ts, dur, packet_count, packet_length, sent_length,
    received_length``. Re-delivered packets count once; a session lasts ``idle`` beyond its last packet."""
    once = packets.dropDuplicates(["packet_id"]).withColumn("end", F.col("ts") + F.col("dur"))
    directed = lambda way: F.coalesce(F.sum(F.when(F.col("direction") == way, F.col("packet_length"))), F.lit(0))
    merged = merge_intervals(once, keys, epsilon=idle, more=[
        F.sum("packet_count").alias("packet_count"), F.sum("packet_length").alias("packet_length"),
        directed("Transmitted").alias("sent_length"), directed("Received").alias("received_length")])
    return merged.withColumn("dur", F.col("end") - F.col("ts") + idle).drop("end", "n")


def network_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each network interface was active, with the packets and bytes it carried."""
    return sessions(Corpus(spark, data_dir).network_packets, ["trace_id", "iface"]).select(
        "trace_id", "iface", "ts", "dur", "packet_count", "packet_length", "sent_length")


def network_use_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which apps used the network: bytes sent and received, and how long each kept an interface active."""
    keys = ["trace_id", "iface", "uid"]
    used = sessions(Corpus(spark, data_dir).network_packets, keys).groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("packet_count", "sent_length", "received_length")], F.sum("dur").alias("active_dur"))
    apps = process_metadata(spark, data_dir).filter(F.col("package").isNotNull()).groupBy("trace_id", "uid").agg(
        F.array_join(F.array_sort(F.collect_set("package")), ",").alias("packages"))
    return null_safe_join(used, apps, ["trace_id", "uid"], "left").select(
        *keys, F.when(F.col("uid").isNotNull(), F.coalesce("packages", F.concat(F.lit("uid="), F.col("uid").cast("string")))).alias("app"),
        "packet_count", "sent_length", "received_length", "active_dur")
