"""Reports over launches, builds, memory, heap dumps and displays, against plain walks over the same records."""

import os
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from spantrail.operators.aggregates import exact_percentiles
from spantrail.plans.heap import WEAK_REFERENT_FIELD, class_references, heap_reachability
from spantrail.plans.slices import slices_of
from spantrail.plans.stack_layout import stack_layout
from spantrail.plans.web_interactions import frame_rates, presented_frames
from spantrail.sources.corpus import Corpus


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def odd(spark, folder):
    return Corpus(spark, folder)


def test_percentiles_of_one_large_group(spark):
    rows = [(None if i % 3 else "a", (i * i * 7_000_003) % 90_000_001) for i in range(500)] + [("a", None), ("b", 5)]
    found = {r.k: r for r in exact_percentiles(spark.createDataFrame(rows, "k string, v long"), ["k"], "v", {"p25": 0.25, "p50": 0.5}, count="n").collect()}
    for key in ("a", None, "b"):
        values = sorted(v for k, v in rows if k == key and v is not None)
        at = 0.25 * (len(values) - 1)
        low = values[int(at)]
        assert found[key].n == len(values) and found[key].p50 == median(values)
        assert found[key].p25 == pytest.approx(low + (values[min(int(at) + 1, len(values) - 1)] - low) * (at % 1))


def plain_peak(rows, lives):
    """Largest total of one trace, looking at every process at every sampled moment."""
    best = None
    for t in sorted({ts for _, ts, _ in rows}):
        held = {}
        for pid in {p for p, _, _ in rows}:
            at, rss = max(((ts, v) for p, ts, v in rows if p == pid and ts <= t), default=(None, None))
            if at is not None and not any(p == pid and end is not None and at <= end < t for p, _, end, _ in lives):
                held[pid] = rss
        if held and (best is None or sum(held.values()) > sum(best[1].values())):
            best = (t, held)
    return best


def test_class_references_equal_a_count(spark, folder, odd):
    objects = {r.object_id: r for r in odd.heap_objects.collect()}
    reachable = heap_reachability(spark, folder).filter("reachable").select("object_id")
    live = {r.object_id for r in reachable.collect()}
    dump = lambda o: (o.trace_id, o.pid, o.dump_ts)
    want = defaultdict(set)
    for r in odd.heap_refs.collect():
        a, b = objects.get(r.owner_id), objects.get(r.owned_id)
        if a and b and dump(a) == dump(b) and r.owner_id in live and r.field_name != WEAK_REFERENT_FIELD:
            want[(*dump(a), a.class_name, r.field_name, b.class_name)].add((r.owner_id, r.owned_id))
    found = {tuple(r)[:6]: tuple(r)[6:] for r in class_references(odd.heap_objects, odd.heap_refs, reachable).collect()}
    sizes = lambda ids: (sum(objects[i].self_size for i in ids), sum(objects[i].native_size for i in ids))
    assert found == {k: (len(v), len({a for a, _ in v}), len({b for _, b in v}), *sizes({b for _, b in v})) for k, v in want.items()}


def test_stacks_take_the_lowest_free_lanes(odd):
    slices = slices_of(odd)
    rows = slices.select("trace_id", "pid", "tid", "slice_seq", "ts", "dur", "depth", "parent_seq").collect()
    by_seq = {(r.trace_id, r.slice_seq): r for r in rows}
    stacks, root = defaultdict(int), {}
    for r in rows:
        top = r
        while top.parent_seq is not None:
            top = by_seq[r.trace_id, top.parent_seq]
        root[r.trace_id, r.slice_seq] = top
        stacks[top] = max(stacks[top], r.depth + 1)
    lanes, held = {}, defaultdict(list)
    for top in sorted(stacks, key=lambda s: (s.trace_id, s.pid, s.ts, s.slice_seq)):
        busy = {lane for lanes_of, end in held[top.trace_id, top.pid] if end > top.ts for lane in lanes_of}
        lane = next(n for n in range(10 ** 6) if not busy & set(range(n, n + stacks[top])))
        held[top.trace_id, top.pid].append((range(lane, lane + stacks[top]), top.ts + top.dur if top.dur >= 0 else float("inf")))
        lanes[top] = lane
    found = {(r.trace_id, r.slice_seq): r.layout_depth for r in stack_layout(slices).collect()}
    assert found == {k: lanes[top] + by_seq[k].depth for k, top in root.items()}


def test_frame_rates_equal_a_walk(spark, odd):
    times = defaultdict(set)
    for r in odd.trace_events.filter("name = 'frame_presented' and ph in ('i', 'I')").collect():
        times[r.trace_id].add(r.ts)
    trace = max(times, key=lambda t: len(times[t]))
    at = sorted(times[trace])
    made = [(trace, i, at[i], at[-1 - i] - at[i] if i < len(at) // 2 else None) for i in range(0, len(at), 3)] + [(-1, 0, 5, 5)]
    found = {(r.trace_id, r.interaction_seq): (r.n_frames, r.fps) for r in frame_rates(
        spark.createDataFrame(made, "trace_id long, interaction_seq long, ts long, dur long"), presented_frames(odd.trace_events)).collect()}
    for t, seq, ts, dur in made:
        inside = [b - a for a, b in zip(at, at[1:]) if t == trace and dur is not None and ts <= a and b <= ts + dur]
        fps = 1e9 * sum(n >= 1e9 / 120 for n in inside) / sum(inside) if inside else None
        assert found[t, seq] == (len(inside), pytest.approx(fps) if inside else None)
