"""Thread energy, CPU and GPU timelines, frame causes and benchmark scores against plain computations."""

import math
import os

import pytest

from spantrail.operators.intervals import sweep_with_shared
from spantrail.plans.energy import thread_energy
from spantrail.plans.frames import growth_causes
from spantrail.plans.web_benchmark import iteration_scores
from spantrail.sources.corpus import Corpus


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return Corpus(spark, os.path.join(data_root, "odd"))


def charged_idle(runs, samples, end):
    """Idle time of one CPU with the thread that woke it."""
    active, since, stretches = False, None, []
    for ts, value in sorted(samples, key=lambda s: (s[0], -1 if s[1] is None else s[1])):
        now = value == 4294967295
        if now and not active:
            since = ts
        if active and not now:
            stretches.append((since, ts))
        active = now
    if active:
        stretches.append((since, end))
    for start, stop in stretches:
        inside = [(max(a, start), min(b, stop), tid) for a, b, tid in runs if max(a, start) < min(b, stop)]
        busy = [r for r in inside if r[2]]
        for a, b, tid in inside:
            if tid == 0 and busy and (a < busy[0][0] or len({r[2] for r in busy}) == 1):
                yield a, b, busy[0][2]


def test_a_side_without_a_key_applies_to_each_key(spark):
    runs = spark.createDataFrame([(1, 0, 100, 500, 10), (2, 3, 0, 5, 7)], "trace_id long, cpu int, ts long, end long, value long")
    shared = spark.createDataFrame([(1, 50, 150, 14), (3, 0, 9, 9)], "trace_id long, ts long, end long, value long")
    got = sweep_with_shared({"tid": runs}, {"hz": shared}, ["trace_id", "cpu"], ["trace_id"]).collect()
    assert {tuple(r) for r in got} == {(1, 0, 50, 100, None, 14), (1, 0, 100, 150, 10, 14), (1, 0, 150, 500, 10, None), (2, 3, 0, 5, 7, None)}


def test_a_frame_names_the_stage_that_grew_most(spark):
    # (slice_seq, parent_seq, ts, dur, name)
    rows = [(1, None, 0, 30, "DrawFrame 1"), (2, 1, 1, 9, "X"), (3, 1, 11, 4, "Y"), (4, 1, 16, 5, "Y"), (5, None, 40, 50, "DrawFrame 2"),
            (6, 5, 41, 10, "Y"), (7, 5, 52, 10, "X"), (8, 5, 63, 5, "Z"), (9, None, 100, 60, "DrawFrame"), (10, None, 200, 70, "DrawFrame 4"), (11, 10, 200, 3, None),
            (12, None, 300, 99, "DrawFrames 5"), (13, 12, 300, 99, "X"), (14, None, 400, -1, "DrawFrame 6"), (15, None, 500, 71, "DrawFrame 7"), (16, 15, 500, 2, None), (17, 15, 502, 0, "b")]
    df = spark.createDataFrame([(1, s, p, 5, None, ts, dur, n) for s, p, ts, dur, n in rows], "trace_id long, slice_seq long, parent_seq long, pid long, tid long, ts long, dur long, name string")
    got = {r.slice_seq: (r.prev_seq, r.extra_dur, r.cause, r.cause_growth) for r in growth_causes(df).collect()}
    assert got == {5: (1, 20, "Z", 5), 10: (9, 10, None, 3), 15: (10, 1, "b", 0)}


def test_only_whole_iterations_are_scored(spark):
    marks, at = [], 0

    def run(*tests, ms=1):
        nonlocal at
        for name, steps in tests:
            for step in ("start", "sync-end", "async-end")[:steps]:
                marks.append((1, at, 9, f"{name}-{step}"))
                at += ms * 1_000_000
    a, b, c = ("A.one", 3), ("A.two.x", 3), ("É-B.one", 3)
    run(a, b, c)                            # suites A and É-B: 4 and 2 ms
    run(a, b, ("É-B.one", 2))               # the last test doesn't end
    run(a)                                  # left after one test
    run(a, b, c, ms=10)
    marks += marks[:4] + [(1, 3, 9, "Menu.open-start"), (1, 4, 9, "ready"), (2, 0, 9, "A.one-start")]
    rows = iteration_scores(spark.createDataFrame(marks, "trace_id long, ts long, pid long, name string")).orderBy("iteration").collect()
    assert [(r.iteration, r.ts, r.n_suites) for r in rows] == [(1, 0, 2), (4, rows[1].ts, 2)] and rows[0].dur == 8_000_000
    assert [r.score for r in rows] == pytest.approx([1000 / math.sqrt(8), 100 / math.sqrt(8)])
