"""Declarative metrics and structured queries.

A :class:`QuerySpec` describes a slice query (source, glob filters, grouping and standard
aggregates) and :func:`run_query` applies it as DataFrame calls, with no SQL text in between.
A :class:`MetricSpec` evaluates one numeric value per dimension tuple and returns it in the flat
summary form ``metric_id, dimensions..., value`` with null values dropped.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spantrail.functions.text import glob
from spantrail.operators.aggregates import exact_percentiles


@dataclass
class QuerySpec:
    name_glob: str | None = None
    thread_glob: str | None = None
    process_glob: str | None = None
    closed_only: bool = False
    group_by: list[str] = field(default_factory=list)
    # output name -> (aggregate, column); aggregates: count, sum, min, max, mean, median,
    # duration_weighted_mean
    aggregates: dict[str, tuple[str, str | None]] = field(default_factory=dict)


def _filters(spec: QuerySpec) -> list[Column]:
    conds = []
    for col, pattern in (("name", spec.name_glob), ("thread_name", spec.thread_glob),
                         ("process_name", spec.process_glob)):
        if pattern is not None:
            # A null value fails every glob.
            conds.append(F.coalesce(glob(F.col(col), pattern), F.lit(False)))
    if spec.closed_only:
        conds.append(F.col("dur") >= 0)
    return conds


def run_query(source: DataFrame, spec: QuerySpec) -> DataFrame:
    """Apply ``spec`` to a slice source (slices with thread and process names)."""
    conds = _filters(spec)
    df = source.filter(reduce(lambda a, b: a & b, conds)) if conds else source
    keys = spec.group_by
    simple, medians = [], {}
    for out, (agg, col) in spec.aggregates.items():
        if agg == "count":
            simple.append(F.count(F.lit(1)).alias(out))
        elif agg == "sum":
            simple.append(F.sum(col).alias(out))
        elif agg == "min":
            simple.append(F.min(col).alias(out))
        elif agg == "max":
            simple.append(F.max(col).alias(out))
        elif agg == "mean":
            simple.append((F.sum(col) / F.count(F.lit(1))).cast("double").alias(out))
        elif agg == "duration_weighted_mean":
            simple.append(F.when(F.sum("dur") != 0, F.sum(F.col(col) * F.col("dur")) / F.sum("dur"))
                          .cast("double").alias(out))
        elif agg == "median":
            medians[out] = col
        else:
            raise ValueError(f"unknown aggregate {agg}")
    result = df.groupBy(*keys).agg(*simple)
    for out, col in medians.items():
        med = exact_percentiles(df, keys, col, {out: 0.5})
        cond = reduce(lambda a, b: a & b, [result[k].eqNullSafe(med[k]) for k in keys])
        result = result.join(med, cond, "left").select(result["*"], med[out])
    cols = [*keys, *spec.aggregates]
    return result.select(*cols)


@dataclass
class MetricSpec:
    metric_id: str
    dimensions: list[str]
    value: str
    aggregate: str = "sum"
    filters: list[Column] = field(default_factory=list)


def evaluate_metric(source: DataFrame, spec: MetricSpec) -> DataFrame:
    """One value per dimension tuple; null dimensions are kept, null values dropped."""
    df = source.filter(reduce(lambda a, b: a & b, spec.filters)) if spec.filters else source
    aggs = {"sum": F.sum, "min": F.min, "max": F.max, "mean": F.avg, "count": F.count}
    out = df.groupBy(*spec.dimensions).agg(aggs[spec.aggregate](spec.value).cast("double").alias("value"))
    return out.filter(F.col("value").isNotNull()).select(F.lit(spec.metric_id).alias("metric_id"),
                                                         *spec.dimensions, "value")
