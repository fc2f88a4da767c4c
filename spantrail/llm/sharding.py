"""Reproducible shuffles into shards: a keyed permutation of row numbers.

A row's number is encrypted with a small Feistel network over pairs of digits in base ``m``,
where ``m * m`` is the least square that covers all rows; numbers that land past the last row are
encrypted again until they fall inside (cycle walking). The result is a permutation of the row
numbers that anyone can compute, and invert, from the seed and the row count alone: place ``p``
means slot ``p div shards`` of shard ``p mod shards``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spantrail.llm.ordering import number_rows
from spantrail.llm.tables import read_table
from spantrail.session import materialize

ROUNDS = 6
WALK_STEPS = 64
ROW_OVERHEAD_BYTES = 16


def permute(number: Column, rows: int, seed: int = 0, inverse: bool = False) -> Column:
    """Place of row ``number`` (0 to ``rows`` - 1) in the shuffle, or with ``inverse`` the way back.

    At most ``m * m - rows`` numbers lie past the end, which bounds a walk exactly for small
    tables; for large ones a walk of ``WALK_STEPS`` steps has odds below 1e-70, and would fail
    loudly.
    """
    m = max(1, math.isqrt(max(rows, 1) - 1) + 1)
    base = F.lit(m).cast("long")
    rounds = list(range(ROUNDS))

    def mixed(digit: Column, i: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), i, digit), base)

    def forward(pair: Column, i: Column) -> Column:
        return F.struct(pair["right"].alias("left"), F.pmod(pair["left"] + mixed(pair["right"], i), base).alias("right"))

    def backward(pair: Column, i: Column) -> Column:
        return F.struct(F.pmod(pair["right"] - mixed(pair["left"], i), base).alias("left"), pair["left"].alias("right"))

    def encrypt(x: Column) -> Column:
        return F.aggregate(
            F.array(*map(F.lit, reversed(rounds) if inverse else rounds)),
            F.struct(F.expr("0L").alias("left"), F.expr("0L").alias("right")) if m == 1 else
            F.struct(F.floor(x / base).cast("long").alias("left"), F.pmod(x, base).alias("right")),
            backward if inverse else forward,
            lambda pair: pair["left"] * base + pair["right"])

    steps = min(m * m - rows, WALK_STEPS)
    place = encrypt(number.cast("long"))
    if steps > 0:
        place = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), place,
                            lambda x, _: F.when(x >= rows, encrypt(x)).otherwise(x))
    return F.when(place < rows, place).otherwise(F.raise_error(F.lit("the walk through the permutation did not end")))


def shuffle_into_shards(df: DataFrame, shards: int, key: str, seed: int = 0, ties: list[str] | None = None) -> DataFrame:
    """Add ``shard`` (int) and ``slot`` (long): where the row goes in the shuffle.

    Shards differ by at most one row and their slots run from 0 without gaps. Rows are numbered
    by ``key`` (a whole number, nulls first), then ``ties``; equal keys without ties may swap
    places. Columns of ``df`` named shard or slot are replaced; an empty table stays empty.
    """
    numbered, rows = number_rows(df, key, ties or [], "_row")
    place = permute(F.col("_row"), rows, seed)
    return (numbered.withColumn("_place", place)
            .withColumn("shard", F.pmod("_place", F.lit(shards)).cast("int"))
            .withColumn("slot", F.expr(f"_place div {shards}"))
            .drop("_row", "_place"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40, seed: int = 7) -> DataFrame:
    """Shard and slot of every document, with its stored size and a checksum of its text.

    A null text counts as no bytes. The law kept is ``rows``: counts at most one apart.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = materialize(read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")))
    placed = shuffle_into_shards(docs, shards, "doc_id", seed, ["text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
