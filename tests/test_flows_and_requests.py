"""Flows between slices and concurrent async operations against plain searches."""

import os
from collections import defaultdict

import pytest

from spantrail.operators.intervals import self_intersect
from spantrail.sources.corpus import Corpus

SLICES = "trace_id long, slice_seq long, parent_seq long, pid long, tid long, ts long, depth int"
FLOWS = "trace_id long, slice_out long, slice_in long"


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return Corpus(spark, os.path.join(data_root, "odd"))


def reached(starts, edges, free):
    """Fewest edges from each start to each node, one at least; ``free`` steps cost nothing."""
    out = {}
    for start in starts:
        layer, seen, hops = {start} | free[start], set(), 0
        while layer:
            hops += 1
            targets = {t for n in layer for t in edges[n]}
            layer = {x for t in targets for x in {t} | free[t]} - seen
            seen |= layer
            out |= {(start, n): hops for n in layer if n != start}
    return out


def both_ways(slices, flows):
    parent = {(r.trace_id, r.slice_seq): (r.trace_id, r.parent_seq) for r in slices if r.parent_seq is not None}
    above, below, out, back = (defaultdict(set) for _ in range(4))
    for r in slices:
        at = r.trace_id, r.slice_seq
        while (up := parent.get(at)) is not None:
            above[r.trace_id, r.slice_seq].add(up)
            below[up].add((r.trace_id, r.slice_seq))
            at = up
    for r in flows:
        out[r.trace_id, r.slice_out].add((r.trace_id, r.slice_in))
        back[r.trace_id, r.slice_in].add((r.trace_id, r.slice_out))
    return reached(list(out), out, below), reached(list(back), back, above)


def pairs(df):
    rows = df.collect()
    found = {((r.trace_id, r.start_seq), (r.trace_id, r.reached_seq)): r.hops for r in rows}
    assert len(found) == len(rows)
    return found


def test_intervals_open_together(spark):
    spans = [(1, None, "A", 10, 30), (1, None, "B", 20, 45), (1, 7, "C", 0, 3_000_000_000)]
    df = spark.createDataFrame(spans, "trace_id long, pid long, item string, ts long, end long")
    rows = {tuple(r)[1:] for r in self_intersect(df, ["trace_id", "pid"], "item").collect()}
    assert rows == {(None, 10, 10, "A", False), (None, 20, 10, "A", False), (None, 20, 10, "B", False), (None, 30, 15, "A", True),
                    (None, 30, 15, "B", False), (None, 45, 0, "B", True), (7, 0, 3_000_000_000, "C", False), (7, 3_000_000_000, 0, "C", True)}
