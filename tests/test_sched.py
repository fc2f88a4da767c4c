"""Scheduler tables checked against plain Python simulations of their rules."""

import os

import pandas as pd

from spantrail.operators import intervals
from spantrail.plans.sched import sched_runs, thread_states
from spantrail.sources.corpus import read_table


def simulate_states(ev: pd.DataFrame) -> set:
    ev = ev.drop_duplicates()
    trans = []
    for r in ev.itertuples():
        if r.event == "sched_switch":
            if r.prev_pid and not pd.isna(r.prev_pid):
                trans.append((r.trace_id, int(r.prev_pid), r.ts, 0, r.cpu, r.common_pid, r.prev_state, None, None, None))
            if r.next_pid and not pd.isna(r.next_pid):
                trans.append((r.trace_id, int(r.next_pid), r.ts, 2, r.cpu, r.common_pid, "Running", r.cpu, None, None))
        elif r.event in ("sched_waking", "sched_wakeup_new") and r.target_pid and not pd.isna(r.target_pid):
            trans.append((r.trace_id, int(r.target_pid), r.ts, 1, r.cpu, r.common_pid, "R", None, r.common_pid,
                          r.in_irq))
    df = pd.DataFrame(trans, columns=["trace_id", "tid", "ts", "kind", "src_cpu", "src_pid", "state", "cpu",
                                      "waker", "irq"]).drop_duplicates()
    out = set()
    for (trace, tid), g in df.groupby(["trace_id", "tid"]):
        g = g.sort_values(["ts", "kind", "src_cpu", "src_pid", "state"], na_position="first")
        accepted, current = [], None
        for r in g.itertuples():
            if r.kind == 1 and current in ("Running", "R", "R+"):
                continue
            accepted.append(r)
            current = r.state
        for i, r in enumerate(accepted):
            dur = accepted[i + 1].ts - r.ts if i + 1 < len(accepted) else -1
            out.add((int(trace), int(tid), int(r.ts), int(dur), None if pd.isna(r.state) else r.state))
    return out


def test_thread_states_match_simulation(spark, data_root):
    for folder in ("sf0.001", "odd"):
        ev = read_table(spark, os.path.join(data_root, folder), "sched_events")
        got = {(r.trace_id, r.tid, r.ts, r.dur, r.state) for r in thread_states(ev).collect()}
        assert got == simulate_states(ev.toPandas())


def test_thread_states_by_time_chunk_equal_single_pass(spark, data_root):
    for folder in ("sf0.001", "odd"):
        ev = read_table(spark, os.path.join(data_root, folder), "sched_events")
        spark.conf.set("spantrail.threads.chunkSeconds", "0")
        single = sorted(tuple(r) for r in thread_states(ev).collect())
        spark.conf.set("spantrail.threads.chunkSeconds", "0.3")
        chunked = sorted(tuple(r) for r in thread_states(ev).collect())
        spark.conf.unset("spantrail.threads.chunkSeconds")
        assert single == chunked


def test_a_thread_switched_out_and_woken_at_once_still_has_a_latency(spark):
    from spantrail.plans.sched import wakeup_latency

    rows = [(1, 7, 0, "Running", 10, 0, None, False), (1, 7, 10, "S", 0, None, None, False),
            (1, 7, 10, "R", 5, None, 9, False), (1, 7, 15, "Running", -1, 0, None, False)]
    states = spark.createDataFrame(rows, "trace_id long, tid long, ts long, state string, dur long, cpu int, waker_tid long, irq_wake boolean")
    found = wakeup_latency(states).collect()
    assert [(r.ts, r.latency, r.runnable_state, r.waker_tid) for r in found] == [(15, 5, "R", 9)]


def test_run_time_by_end_state(spark):
    from spantrail.plans.sched import time_by_end_state

    runs = spark.createDataFrame([(1, 0, 0, 30, 5, "S"), (1, 0, 30, 10, 0, "R"), (1, 0, 40, 10, 6, "S"), (1, 0, 50, -1, 5, None)],
                                 "trace_id long, cpu int, ts long, dur long, tid long, end_state string")
    bounds = spark.createDataFrame([(1, 0, 90)], "trace_id long, start_ts long, end_ts long")
    found = {r.end_state: (r.n_runs, r.run_time, r.share) for r in time_by_end_state(runs, bounds).collect()}
    assert found == {"S": (2, 40, 0.5), None: (1, 40, 0.5)}


def test_tasks_for_cpu_runs_grow_with_the_input(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/sched_events.parquet"
    spark.range(2000).selectExpr("1L trace_id", "id ts", "int(id % 50) cpu", "'sched_switch' event", "id % 7 prev_pid",
                                 "(id + 50) % 7 next_pid").write.parquet(path)
    events = read_table(spark, scratch_dir, "sched_events")
    monkeypatch.setattr(intervals, "INPUT_BYTES_PER_TASK", -(-intervals.input_bytes(events) // 10))
    runs = sched_runs(events)
    assert runs.rdd.getNumPartitions() == 10
    assert runs.filter("dur = 50").count() == 1950
