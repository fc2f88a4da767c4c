"""The SQL surface: views over derived tables, scalar SQL functions and a table function."""

from pyspark.sql import functions as F

from spantrail.plans.slice_reports import top_longest
from spantrail.plans.slices import json_events_to_slices
from spantrail.plans.sql import register


def test_views_and_functions(spark, tiny):
    names = register(spark, tiny)
    assert {"slice", "sched", "thread_state", "counter_interval", "process", "flow"} <= set(names)
    got = spark.sql("""
        SELECT trace_id, pid, tid, rank, slice_seq FROM (
          SELECT *, row_number() OVER (PARTITION BY trace_id, pid, tid ORDER BY dur DESC, ts, slice_seq) AS rank
          FROM slice WHERE dur >= 0) WHERE rank <= 10""")
    expect = top_longest(json_events_to_slices(spark, tiny)).select("trace_id", "pid", "tid", "rank", "slice_seq")
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expect.collect())
    row = spark.sql("SELECT time_to_min(100000000000000) AS m, time_to_hours(100000000000000) AS h, "
                    "time_to_days(100000000000000) AS d, strip_hex('1=22@333-444') AS n, "
                    "extract_arg('{\"dest_pid\": 7}', 'dest_pid') AS a").collect()[0]
    assert (row.m, row.h, row.d, row.n, row.a) == (1666, 27, 1, "1=22@<num>-<num>", "7")
    one = spark.sql("SELECT trace_id, tid FROM slice LIMIT 1").collect()[0]
    t = spark.sql(f"SELECT count(*) AS n FROM thread_slices({one.trace_id}, {one.tid})").collect()[0].n
    assert t == json_events_to_slices(spark, tiny).filter(
        (F.col("trace_id") == one.trace_id) & (F.col("tid") == one.tid)).count()
