"""Readers for the corpus tables and the settings the jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spantrail.session import materialize

BROADCAST_ROWS = 100_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shuffle_width(spark: SparkSession) -> int:
    """Shuffle partitions of the session: how widely a cluster wants its work spread."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def join_counted(left: DataFrame, right: DataFrame, on, how: str, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join a side that is usually short: it is stored and counted first, broadcast up to
    ``max_rows`` narrow rows, and joined by a shuffle beyond that."""
    right = materialize(right)
    return left.join(right.hint("broadcast") if right.count() <= max_rows else right, on, how)
