"""Clock conversion and event arguments against their definitions."""

import json
import os
from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from spantrail.plans.clocks import convert_times, slice_clock_times, utc_text
from spantrail.plans.event_args import arg_sets, event_args, flatten_args, invalid_arg_counts, leaves, write_arg_sets
from spantrail.sources.corpus import Corpus


def on_clock(ts, readings):
    """``readings``: (ts, value), sorted."""
    if not readings:
        return None
    if ts <= readings[0][0]:
        return readings[0][1]
    at, value = max(r for r in readings if r[0] <= ts)
    later = [v for t, v in readings if t > ts][:1]
    return value if at == ts else min([value + ts - at, *later])


def test_times_between_readings(spark):
    snapshots = spark.createDataFrame([(1, t, "realtime", v) for t, v in [(100, 1000), (200, 1050), (200, 1050), (200, 1060)]] + [(1, 5, "other", 1)],
                                      "trace_id long, ts long, clock string, clock_value long")
    rows = spark.createDataFrame([(1, t, t) for t in (50, 120, 180, 200, 230)] + [(2, 1, 7)], "trace_id long, slice_seq long, ts long")
    got = {(r.trace_id, r.ts): (r.realtime, r.monotonic) for r in convert_times(rows, snapshots, "slice_seq").collect()}
    assert got == {(1, 50): (1000, None), (1, 120): (1020, None), (1, 180): (1050, None), (1, 200): (1050, None), (1, 230): (1080, None), (2, 7): (None, None)}


def test_slice_times_equal_a_search(spark, data_root):
    c = Corpus(spark, os.path.join(data_root, "odd"))
    readings = defaultdict(dict)
    for r in c.clock_snapshots.distinct().collect():
        known = readings[r.trace_id, r.clock]
        known[r.ts] = min(r.clock_value, known.get(r.ts, r.clock_value))
    rows = slice_clock_times(spark, c.data_dir).collect()
    assert len(rows) > 1000
    for r in rows:
        for clock in ("realtime", "monotonic"):
            assert r[clock] == on_clock(r.ts, sorted(readings[r.trace_id, clock].items()))
        if r.realtime is not None:
            day = datetime(1970, 1, 1) + timedelta(seconds=r.realtime // 10 ** 9)
            assert r.realtime_text == f"{day.isoformat()}.{r.realtime % 10 ** 9:09d}"


def test_text_of_times_before_1970_and_in_other_zones(spark):
    df = spark.createDataFrame([(-1,), (0,), (None,), (86_399_999_999_999,)], "ns long")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    got = [r[0] for r in df.select(utc_text(F.col("ns"))).collect()]
    spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["1969-12-31T23:59:59.999999999", "1970-01-01T00:00:00.000000000", None, "1970-01-01T23:59:59.999999999"]


def test_leaves_of_all_kinds():
    text = '{"a": {"b": [1, null, {"c": true}, [" É "]]}, "n": null, "o": {}, "l": [], "big": 9223372036854775808, "low": -9223372036854775808, "r": 1.0, "e": 1e2, "x": "\\ud800"}'
    assert {x[0]: x[1:] for x in leaves(text)} == {
        "args.a.b[0]": ("args.a.b", "int", 1, None, None), "args.a.b[1].c": ("args.a.b.c", "bool", 1, None, None),
        "args.a.b[2][0]": ("args.a.b", "string", None, None, " É "), "args.big": ("args.big", "real", None, 2.0 ** 63, None),
        "args.low": ("args.low", "int", -2 ** 63, None, None), "args.r": ("args.r", "real", None, 1.0, None),
        "args.e": ("args.e", "real", None, 100.0, None), "args.x": ("args.x", "string", None, None, "�")}
    assert leaves("{}") == [] and leaves('{"a": 1, "a": 2}')[0][3] == 2
    assert [leaves(t) for t in (None, "", "[1]", "3", '{"a": NaN}', "{")] == [None] * 6


def test_equal_sets_share_an_id_and_are_stored_once(spark, tmp_path):
    texts = ['{"a": 1, "b": "x"}', '{"b":"x","a":1}', '{"a": 1.0, "b": "x"}', '{"a": true, "b": "x"}', '{"a": [1], "b": "x"}', "{}", "no json", None, '{"a": "1", "b": "x"}']
    rows = [(1, i, t) for i, t in enumerate(texts)] + [(1, 0, texts[0]), (2, 0, texts[0])]
    flat = flatten_args(spark.createDataFrame(rows, "trace_id long, seq long, args string"))
    ids = {(r.trace_id, r.seq): r.arg_set_id for r in event_args(flat).collect()}
    assert ids[1, 0] == ids[1, 1] and len({ids[1, i] for i in (1, 2, 3, 4, 8)}) == 5 and not {(1, 5), (1, 6), (1, 7)} & ids.keys()
    assert event_args(flat).count() == 2 * 7 and arg_sets(flat).count() == 2 * 6
    assert [tuple(r) for r in invalid_arg_counts(flat).collect()] == [(1, 1)]
    write_arg_sets(flat, str(tmp_path / "sets"), str(tmp_path / "events"))
    back = spark.read.parquet(str(tmp_path / "events")).join(spark.read.parquet(str(tmp_path / "sets")), ["trace_id", "arg_set_id"])
    columns = ["trace_id", "seq", "key", "value_type", "int_value", "real_value", "string_value"]
    assert {tuple(r) for r in back.select(columns).collect()} == {tuple(r) for r in event_args(flat).select(columns).collect()}


def test_values_of_real_events_come_back(spark, data_root):
    c = Corpus(spark, os.path.join(data_root, "odd"))
    rows = {(r.trace_id, r.seq, r.key): (r.int_value, r.real_value, r.string_value) for r in event_args(flatten_args(c.trace_events)).collect()}
    want = {}
    for r in c.trace_events.filter("args is not null").select("trace_id", "seq", "args").distinct().collect():
        for k, v in json.loads(r.args).items():     # these tables hold flat objects
            want[r.trace_id, r.seq, f"args.{k}"] = v
    assert rows.keys() == want.keys() and all(want[k] in v for k, v in rows.items())
