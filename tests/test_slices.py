"""Slice building checked against a plain Python stack simulation, on built rows and real tables."""

import os

import pandas as pd

from spantrail.plans.slices import build_slices
from spantrail.sources.corpus import read_table

EVENT_COLS = ("trace_id long, seq long, ph string, ts long, dur long, pid long, tid long, cat string, "
              "name string, scope string, id string, args string, arrived_at timestamp_ntz")


def simulate(events: pd.DataFrame) -> dict:
    """Reference pairing: a stack per track, X ends before other records at the same time."""
    ev = events.drop_duplicates(["trace_id", "seq"])
    ev = ev[ev.ph.isin(["B", "E", "X"])]
    toks = []
    for r in ev.itertuples():
        tid = -1 if pd.isna(r.tid) else r.tid
        if r.ph in ("B", "X"):
            toks.append(((r.trace_id, r.pid, tid), (r.ts, 1, r.seq, 0), 1, r))
        if r.ph == "E":
            toks.append(((r.trace_id, r.pid, tid), (r.ts, 1, r.seq, 0), -1, r))
        if r.ph == "X" and not pd.isna(r.dur):
            d = max(int(r.dur), 0)
            toks.append(((r.trace_id, r.pid, tid), (r.ts + d, 0, r.seq, 0) if d > 0 else (r.ts, 1, r.seq, 1), -1, r))
    toks.sort(key=lambda t: (t[0], t[1]))
    out, stacks = {}, {}
    for track, order, delta, r in toks:
        st = stacks.setdefault(track, [])
        if delta > 0:
            out[(r.trace_id, r.seq)] = dict(ts=r.ts, dur=-1, depth=len(st), parent=st[-1] if st else None)
            st.append(r.seq)
        elif st:
            s = st.pop()
            out[(r.trace_id, s)]["dur"] = order[0] - out[(r.trace_id, s)]["ts"]
    return out


def compare(spark, events_df):
    got = {(r.trace_id, r.slice_seq): (r.ts, r.dur, r.depth, r.parent_seq)
           for r in build_slices(events_df)[0].collect()}
    expect = {k: (v["ts"], v["dur"], v["depth"], v["parent"]) for k, v in simulate(events_df.toPandas()).items()}
    assert got == expect


def test_odd_rows_built_by_hand(spark):
    # Made-up records: a stray end, a repeated row, an X whose end meets the next begin, a
    # zero-length X, an E that repeats the name, an unclosed begin and an X that outlives a child.
    rows = [
        (1, 1, "E", 5, None, 10, 11, None, None, None, None, None, None),
        (1, 2, "B", 10, None, 10, 11, "c", "a", None, None, None, None),
        (1, 2, "B", 10, None, 10, 11, "c", "a", None, None, None, None),
        (1, 3, "X", 12, 8, 10, 11, None, "x", None, None, None, None),
        (1, 4, "B", 20, None, 10, 11, None, "after", None, None, None, None),
        (1, 5, "E", 25, None, 10, 11, None, "after", None, None, None, None),
        (1, 6, "X", 25, 0, 10, 11, None, "zero", None, None, None, None),
        (1, 7, "E", 30, None, 10, 11, None, None, None, None, None, None),
        (1, 8, "X", 40, 10, 10, 11, None, "outer", None, None, None, None),
        (1, 9, "B", 45, None, 10, 11, None, "child", None, None, None, None),
        (1, 10, "B", 60, None, 10, 11, None, "open", None, None, None, None),
        (1, 11, "X", 61, None, 10, 11, None, "no duration, closed by an end", None, None, None, None),
        (1, 12, "E", 64, None, 10, 11, None, None, None, None, None, None),
        (1, 13, "X", 65, None, 10, 11, None, "no duration, never closed", None, None, None, None),
        (2, 1, "B", 10, None, 10, 11, None, "other trace same ids", None, None, None, None),
    ]
    compare(spark, spark.createDataFrame(rows, EVENT_COLS))


def test_matches_simulation_on_small_and_odd_tables(spark, data_root):
    for folder in ("sf0.001", "odd"):
        compare(spark, read_table(spark, os.path.join(data_root, folder), "trace_events"))


def test_dropped_ends_are_counted(spark):
    rows = [(1, 1, "E", 5, None, 1, 1, None, None, None, None, None, None),
            (1, 2, "B", 6, None, 1, 1, None, "a", None, None, None, None),
            (1, 3, "E", 7, None, 1, 1, None, None, None, None, None, None),
            (1, 4, "E", 8, None, 1, 1, None, None, None, None, None, None)]
    slices, dropped = build_slices(spark.createDataFrame(rows, EVENT_COLS))
    assert sorted(r.seq for r in dropped.collect()) == [1, 4]
    assert [(r.slice_seq, r.dur) for r in slices.collect()] == [(2, 1)]


def test_one_pass_ancestors_equal_parent_link_closure(spark, data_root):
    from spantrail.operators.trees import ancestor_closure
    from spantrail.plans.slice_reports import slice_ancestor_pairs, slice_tree

    for folder in ("sf0.001", "odd"):
        s = build_slices(read_table(spark, os.path.join(data_root, folder), "trace_events"))[0]
        fast = sorted(tuple(r) for r in slice_ancestor_pairs(s).select("trace_id", "id", "ancestor", "distance").collect())
        slow = sorted(tuple(r) for r in ancestor_closure(slice_tree(s), ["trace_id"]).select(
            "trace_id", "id", "ancestor", "distance").collect())
        assert fast == slow


def test_time_chunked_pairing_equals_single_pass(spark, data_root):
    # Chunks far shorter than the tracks force every cross-chunk case: sums, minima, closes
    # and parents found in other chunks.
    rows = [
        (1, 1, "E", 5, None, 10, 11, None, None, None, None, None, None),
        (1, 2, "B", 10, None, 10, 11, "c", "a", None, None, None, None),
        (1, 2, "B", 10, None, 10, 11, "c", "a", None, None, None, None),
        (1, 3, "X", 12, 30, 10, 11, None, "x", None, None, None, None),
        (1, 4, "B", 20, None, 10, 11, None, "in x", None, None, None, None),
        (1, 5, "E", 47, None, 10, 11, None, None, None, None, None, None),
        (1, 6, "E", 48, None, 10, 11, None, None, None, None, None, None),
        (1, 7, "E", 49, None, 10, 11, None, None, None, None, None, None),
        (1, 8, "E", 50, None, 10, 11, None, None, None, None, None, None),
        (1, 9, "B", 61, None, 10, 11, None, "late", None, None, None, None),
    ]
    events = spark.createDataFrame(rows, EVENT_COLS)
    for width in (1, 3, 7, 1000):
        got = {(r.trace_id, r.slice_seq): (r.ts, r.dur, r.depth, r.parent_seq)
               for r in build_slices(events, chunk_ns=width)[0].collect()}
        expect = {k: (v["ts"], v["dur"], v["depth"], v["parent"]) for k, v in simulate(events.toPandas()).items()}
        assert got == expect, width
        dropped = sorted(r.seq for r in build_slices(events, chunk_ns=width)[1].collect())
        assert dropped == [1, 7, 8]
    for folder in ("sf0.001", "odd"):
        ev = read_table(spark, os.path.join(data_root, folder), "trace_events")
        a = sorted(tuple(r) for r in build_slices(ev)[0].collect())
        b = sorted(tuple(r) for r in build_slices(ev, chunk_ns=2_000_000_000)[0].collect())
        assert a == b
