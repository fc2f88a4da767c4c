"""Global order without a global sort task: ranges of a key, and row numbers built from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spantrail.llm.tables import shuffle_width

LOWEST = -(2 ** 63)


def range_edges(df: DataFrame, key: Column, ranges: int | None = None) -> list[int]:
    """First keys of up to ``ranges`` stretches that hold about equally many rows.

    Every edge is a key that occurs in ``df``, so no stretch is empty. The list has at most
    ``ranges`` entries (by default four for each shuffle partition), whatever the input.
    """
    n = ranges or 4 * shuffle_width(df.sparkSession)
    found = df.select(key.alias("k")).agg(
        F.min("k").alias("first"),
        F.percentile_approx("k", [i / n for i in range(1, n)] or [0.5], max(10_000, 20 * n)).alias("rest")).first()
    return [] if found["first"] is None else sorted({found["first"], *(found["rest"] or [])})


def range_of(key: Column, edges: list[int]) -> Column:
    """Index of the stretch that ``key`` falls in, by binary search over the edges."""
    table = F.array(*map(F.lit, edges)) if edges else F.array(F.lit(LOWEST))
    steps = [2 ** i for i in reversed(range(max(1, len(edges).bit_length())))]
    return F.aggregate(
        F.array(*map(F.lit, steps)), F.lit(0),
        lambda at, step: F.when(F.get(table, at + step) <= key, at + step).otherwise(at))


def number_rows(df: DataFrame, key: str, ties: list[str], name: str) -> tuple[DataFrame, int]:
    """Add ``name``: the row's place, from 0, in the order of ``key`` (nulls first) then ``ties``.

    Rows are counted per stretch of the key, so no task sees more than its stretch. Returns the
    numbered rows and their count. Rows equal in all of these columns may swap places.
    """
    place = F.coalesce(F.col(key), F.lit(LOWEST))
    ranged = df.withColumn("_range", range_of(place, range_edges(df, place)))
    counts = ranged.groupBy("_range").count().collect()  # one row for each stretch
    before, total = {}, 0
    for r in sorted(counts, key=lambda r: r["_range"]):
        before[r["_range"]] = total
        total += r["count"]
    starts = F.array(*(F.lit(before.get(i, 0)).cast("long") for i in range(max(before, default=0) + 1)))
    within = Window.partitionBy("_range").orderBy(F.col(key).asc_nulls_first(), *ties)
    numbered = ranged.withColumn(name, F.get(starts, F.col("_range")) + F.row_number().over(within) - 1)
    return numbered.drop("_range"), total
