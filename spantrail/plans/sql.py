"""Spark SQL surface: corpus and derived tables as temp views, and SQL functions.

``register(spark, data_dir)`` exposes the raw tables and the tables the jobs derive from them
(slices, runs, thread states, counters, processes, flows, async slices) as lazily evaluated
temporary views, and defines SQL functions, so analyses can be written as plain Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from spantrail.plans.async_flows import async_slices, flow_edges
from spantrail.plans.bounds import trace_bounds
from spantrail.plans.counters import import_counters, leading_intervals
from spantrail.plans.processes import process_lifetimes, thread_lifetimes
from spantrail.plans.sched import sched_runs, thread_states
from spantrail.plans.slices import build_slices
from spantrail.sources.corpus import SCHEMAS, Corpus

# SQL functions: time unit conversions (integer nanoseconds; the to_* forms truncate),
# argument lookup in JSON argument text, and id normalization in names.
SQL_FUNCTIONS = [
    "CREATE OR REPLACE TEMPORARY FUNCTION time_from_us(x BIGINT) RETURNS BIGINT RETURN x * 1000",
    "CREATE OR REPLACE TEMPORARY FUNCTION time_from_ms(x BIGINT) RETURNS BIGINT RETURN x * 1000000",
    "CREATE OR REPLACE TEMPORARY FUNCTION time_from_s(x BIGINT) RETURNS BIGINT RETURN x * 1000000000",
    "CREATE OR REPLACE TEMPORARY FUNCTION time_from_min(x BIGINT) RETURNS BIGINT RETURN x * 60000000000",
    "CREATE OR REPLACE TEMPORARY FUNCTION time_from_hours(x BIGINT) RETURNS BIGINT RETURN x * 3600000000000",
    "CREATE OR REPLACE TEMPORARY FUNCTION time_from_days(x BIGINT) RETURNS BIGINT RETURN x * 86400000000000",
    "CREATE OR REPLACE TEMPORARY FUNCTION time_to_us(x BIGINT) RETURNS BIGINT RETURN x DIV 1000",
    "CREATE OR REPLACE TEMPORARY FUNCTION time_to_ms(x BIGINT) RETURNS BIGINT RETURN x DIV 1000000",
    "CREATE OR REPLACE TEMPORARY FUNCTION time_to_s(x BIGINT) RETURNS BIGINT RETURN x DIV 1000000000",
    "CREATE OR REPLACE TEMPORARY FUNCTION time_to_min(x BIGINT) RETURNS BIGINT RETURN x DIV 60000000000",
    "CREATE OR REPLACE TEMPORARY FUNCTION time_to_hours(x BIGINT) RETURNS BIGINT RETURN x DIV 3600000000000",
    "CREATE OR REPLACE TEMPORARY FUNCTION time_to_days(x BIGINT) RETURNS BIGINT RETURN x DIV 86400000000000",
    "CREATE OR REPLACE TEMPORARY FUNCTION extract_arg(args STRING, arg_key STRING) RETURNS STRING "
    "RETURN get_json_object(args, concat('$.', arg_key))",
    "CREATE OR REPLACE TEMPORARY FUNCTION strip_hex(s STRING) RETURNS STRING "
    "RETURN regexp_replace(s, '(?<=0x)[0-9a-fA-F]{3,}|[0-9][0-9a-fA-F]{2,}', '<num>')",
]

THREAD_SLICES_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION thread_slices(trace BIGINT, thread BIGINT)
RETURNS TABLE (slice_seq BIGINT, ts BIGINT, dur BIGINT, name STRING, depth INT)
RETURN SELECT slice_seq, ts, dur, name, depth FROM slice WHERE trace_id = trace AND tid = thread
"""


def register(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the raw and derived tables of ``data_dir`` and the SQL functions; returns the
    view names. Views are lazy: nothing runs until a query reads them."""
    c = Corpus(spark, data_dir)
    views = {name: c.table(name) for name in SCHEMAS}
    slices, _ = build_slices(c.trace_events)
    bounds = trace_bounds(c)
    counters = import_counters(c.counter_samples)[0]
    views.update({
        "slice": slices,
        "sched": sched_runs(c.sched_events),
        "thread_state": thread_states(c.sched_events),
        "counter": counters,
        "counter_interval": leading_intervals(counters, bounds),
        "process": process_lifetimes(c.process_records),
        "thread": thread_lifetimes(c.process_records),
        "flow": flow_edges(c.trace_events, bounds)[0],
        "async_slice": async_slices(c.trace_events),
        "trace_bounds": bounds,
    })
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for stmt in SQL_FUNCTIONS:
        spark.sql(stmt)
    spark.sql(THREAD_SLICES_FUNCTION)
    return sorted(views)
