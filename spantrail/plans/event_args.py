"""Event arguments as typed key and value rows.

Arguments come as JSON objects of any depth. Each leaf becomes a row with its path, type and value;
the leaves of one event form a set, and sets get an id made from their content, so that the many
events with equal arguments share one stored set.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from spantrail.sources.corpus import Corpus

LEAF = (StructType().add("key", StringType()).add("flat_key", StringType()).add("value_type", StringType())
        .add("int_value", LongType()).add("real_value", DoubleType()).add("string_value", StringType()))
LONGS = range(-(2 ** 63), 2 ** 63)


def _no_constant(text: str):
    raise ValueError(f"{text} is not JSON")


def _whole(text: str) -> int | float:
    """A whole number, as a real if it has more than 64 bits."""
    return int(text) if len(text) <= 20 and int(text) in LONGS else float(text)


def _valid(text: str) -> str:
    """Text without halves of characters, which JSON can escape but UTF-8 can't hold."""
    return text if text.isascii() else text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def leaves(text: str | None) -> list[tuple] | None:
    """The typed leaves of a JSON object, one for each key; None if the text is no JSON object.

    Nulls, empty objects and empty lists have no leaf, and nulls take no place in a list. Of several
    members with one name the last counts.
    """
    try:
        root = json.loads(text, parse_int=_whole, parse_constant=_no_constant)
    except (TypeError, ValueError, RecursionError):
        return None
    if not isinstance(root, dict):
        return None
    found, todo = {}, [("args", "args", root)]
    while todo:
        key, flat, value = todo.pop()
        if isinstance(value, dict):
            todo += [(f"{key}.{_valid(name)}", f"{flat}.{_valid(name)}", x) for name, x in value.items()]
        elif isinstance(value, list):
            todo += [(f"{key}[{i}]", flat, x) for i, x in enumerate(x for x in value if x is not None)]
        elif isinstance(value, bool):
            found[key] = (key, flat, "bool", int(value), None, None)
        elif isinstance(value, int):
            found[key] = (key, flat, "int", value, None, None)
        elif isinstance(value, float):
            found[key] = (key, flat, "real", None, value, None)
        elif value is not None:
            found[key] = (key, flat, "string", None, None, _valid(value))
    return [found[key] for key in sorted(found)]


def flatten_args(events: DataFrame) -> DataFrame:
    """``trace_id, seq``, the event's leaves as an array (``leaves``, null for invalid arguments) and
    ``arg_set_id``, for each event with arguments; re-delivered copies count once.

    Two events have the same ``arg_set_id`` if their leaves are equal; the id is a 64-bit hash of them.
    """
    def run(texts: pd.Series) -> pd.Series:
        # Many events carry the same text.
        known = {t: leaves(t) for t in texts.unique()}
        return pd.Series([known[t] for t in texts], dtype=object)
    parsed = F.pandas_udf(run, ArrayType(LEAF))
    once = events.filter(F.col("args").isNotNull()).select("trace_id", "seq", "args").dropDuplicates(["trace_id", "seq"])
    return once.select("trace_id", "seq", parsed("args").alias("leaves")).withColumn(
        "arg_set_id", F.xxhash64(F.size("leaves"), "leaves"))


def event_args(flat: DataFrame) -> DataFrame:
    """One row for each event and leaf of :func:`flatten_args`."""
    return flat.select("trace_id", "seq", "arg_set_id", F.explode("leaves").alias("x")).select(
        "trace_id", "seq", "x.*", "arg_set_id")


def arg_sets(flat: DataFrame) -> DataFrame:
    """Each distinct set of a trace once: ``trace_id, arg_set_id`` and the columns of its leaves."""
    sets = flat.filter(F.size("leaves") > 0).groupBy("trace_id", "arg_set_id").agg(F.any_value("leaves").alias("leaves"))
    return sets.select("trace_id", "arg_set_id", F.explode("leaves").alias("x")).select("trace_id", "arg_set_id", "x.*")


def invalid_arg_counts(flat: DataFrame) -> DataFrame:
    """Events of each trace whose arguments are no JSON object."""
    return flat.filter(F.col("leaves").isNull()).groupBy("trace_id").agg(F.count(F.lit(1)).alias("n_invalid_args"))


def write_arg_sets(flat: DataFrame, sets_path: str, events_path: str, mode: str = "overwrite") -> None:
    """Store each distinct set once, and which set every event has, partitioned by trace."""
    arg_sets(flat).write.mode(mode).partitionBy("trace_id").parquet(sets_path)
    flat.filter(F.size("leaves") > 0).select("trace_id", "seq", "arg_set_id").write.mode(mode).partitionBy("trace_id").parquet(events_path)


def event_args_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """The arguments of every event, one row for each value."""
    return event_args(flatten_args(Corpus(spark, data_dir).trace_events))
