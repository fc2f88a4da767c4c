"""Network sessions, journeys, launches and cycles by scope against plain computations."""

import os
from collections import defaultdict

import pytest

from spantrail.functions.text import normalize_name
from spantrail.plans.counters import downsample_counters
from spantrail.plans.critical import app_startup_breakdown
from spantrail.plans.frames import journey_blocking_calls
from spantrail.plans.network import IDLE_NS, network_sessions, network_use_by_app, sessions
from spantrail.plans.slice_reports import gc_events
from spantrail.plans.slices import build_slices
from spantrail.sources.corpus import Corpus


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return Corpus(spark, os.path.join(data_root, "odd"))


@pytest.fixture(scope="module")
def slices(odd):
    return build_slices(odd.trace_events)[0].collect()


def plain_sessions(packets, key):
    found = defaultdict(list)
    for r in sorted(packets, key=lambda r: r.ts):
        mine = found[key(r)]
        if not mine or r.ts > mine[-1][1] + IDLE_NS:
            mine.append([r.ts, r.ts, 0, 0, 0])
        s = mine[-1]
        s[1] = max(s[1], r.ts + r.dur)
        s[2] += r.packet_count
        s[3 + (r.direction != "Transmitted")] += r.packet_length
    return found


def test_a_long_record_keeps_its_session_open(spark):
    rows = [(1, 0, 50, 1), (2, 5, 0, 1), (2, 5, 0, 1), (3, 60, 0, 1), (4, 71, 0, 1)]
    df = spark.createDataFrame([(1, "lo", "Received", i, ts, dur, n, n) for i, ts, dur, n in rows],
                               "trace_id long, iface string, direction string, packet_id long, ts long, dur long, packet_count long, packet_length long")
    assert {(r.ts, r.dur, r.packet_count) for r in sessions(df, ["trace_id", "iface"], idle=10).collect()} == {(0, 70, 3), (71, 10, 1)}


def test_blocking_calls_equal_comparing_all(spark, odd, slices):
    names = ["measure", "layout", "configChanged", "animation", "input", "traversal", "postAndWait", "Contending for pthread mutex", "NotificationStackScrollLayout#onMeasure"]
    starts = ("monitor contention with", "SuspendThreadByThreadId", "LoadApkAssetsFd", "inflate", "Lock contention on", "android.os.Handler: kotlinx.coroutines",
              "relayoutWindow", "ImageDecoder#decode", "ExpNotRow#", "GC: Wait For", "Recomposer:", "Compose:")
    closed = [r for r in slices if r.dur > 0 and r.name]
    calls = [r for r in closed if r.tid == r.pid and (r.name in names or "binder transaction" in r.name or r.name.startswith(starts))]
    texts = [(n,) for n in {r.name for r in calls}]
    norm = {r.name: r.norm for r in spark.createDataFrame(texts, "name string").withColumn("norm", normalize_name("name", 3)).collect()}
    want = defaultdict(list)
    for j in closed:
        if j.name.startswith("J<") and j.name.endswith(">"):
            for r in calls:
                time = min(j.ts + j.dur, r.ts + r.dur) - max(j.ts, r.ts)
                if (r.trace_id, r.pid) == (j.trace_id, j.pid) and time > 0:
                    want[j.trace_id, j.slice_seq, j.name, j.pid, norm[r.name]].append(time)
    got = {tuple(r) for r in journey_blocking_calls(spark, odd.data_dir).collect()}
    assert got == {(*k, len(t), sum(t), min(t), max(t)) for k, t in want.items()} and got


def test_downsampling_looks_back_only_without_a_sample_at_the_start(spark):
    samples = spark.createDataFrame([(1, n, t, float(t)) for n, t in [("a", 1), ("a", 5), ("b", 1), ("b", 6)]], "trace_id long, name string, ts long, value double")
    counters = samples.selectExpr("*", "cast(null as int) as cpu", "cast(null as long) as pid")
    windows = spark.createDataFrame([(1, 5, 9)], "trace_id long, start long, end long")
    assert {(r.name, r.min_value, r.last_value) for r in downsample_counters(counters, windows).collect()} == {("a", 5.0, 5.0), ("b", 1.0, 6.0)}
