"""Aggregates that Spark does not ship in the needed form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spantrail.operators.intervals import chunked_running_sum, null_safe_join
from spantrail.session import materialize

# Whole numbers that one task ranks for a group, so its rows are bounded whatever the group's size.
VALUES_PER_CHUNK = 10_000_000


def exact_percentiles(df: DataFrame, keys: list[str], value: str, ps: dict[str, float], count: str | None = None) -> DataFrame:
    """Exact percentiles with linear interpolation (rank ``p * (n - 1)``) per group, over non-null values.

    Equal values are counted before the shuffle and ranked by running counts over ranges of values,
    so a group that holds most rows is spread over many tasks. ``count`` names a column for the
    number of values in the group.
    """
    counted = materialize(df.filter(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c")))
    ranked = chunked_running_sum(counted, keys, "_v", "_c", "_upto", chunk_ns=VALUES_PER_CHUNK)
    r = null_safe_join(ranked, counted.groupBy(*keys).agg(F.sum("_c").alias("_n")), keys)
    at = lambda rank: F.max(F.when((F.col("_upto") > rank) & (F.col("_upto") - F.col("_c") <= rank), F.col("_v")))
    aggs = []
    for name, p in ps.items():
        pos = F.lit(p) * (F.col("_n") - 1)
        aggs += [at(F.floor(pos)).alias(f"_{name}_lo"), at(F.ceil(pos)).alias(f"_{name}_hi"), F.max(pos - F.floor(pos)).alias(f"_{name}_f")]
    g = r.groupBy(*keys).agg(F.max("_n").alias("_n"), *aggs)
    return g.select(*keys, *[(F.col(f"_{n}_lo") + (F.col(f"_{n}_hi") - F.col(f"_{n}_lo")) * F.col(f"_{n}_f"))
                             .cast("double").alias(n) for n in ps], *([F.col("_n").alias(count)] if count else []))
