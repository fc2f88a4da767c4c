"""System calls, memory records and kills against plain walks over the same records."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from spantrail.plans.kernel import credited_memory, low_memory_kills, syscalls
from spantrail.sources.corpus import SCHEMAS, Corpus


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return Corpus(spark, os.path.join(data_root, "odd"))


def records(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def paired_calls(events, names):
    enters, exits, out, used = defaultdict(list), defaultdict(list), {}, set()
    for trace, ts, event, tid, number in events:
        if event == "sys_enter":
            enters[trace, tid].append((ts, number))
        elif event == "sys_exit":
            exits[trace, tid, number].append(ts)
    for (trace, tid), calls in enters.items():
        for ts, number in calls:
            if number not in names:
                continue
            limit = min((t for t, _ in calls if t > ts), default=float("inf"))
            mine = exits[trace, tid, number]
            end = min((t for t in mine if ts < t <= limit), default=ts if ts in mine else None)
            if names[number] == "sys_rt_sigreturn":
                end = None
            out[trace, tid, ts, number] = 0 if names[number] == "sys_rt_sigreturn" else -1 if end is None else end - ts
            used.add((trace, tid, number, end))
    dropped = sum(1 for key, times in exits.items() for t in times if (*key, t) not in used)
    return out, dropped


def test_calls_equal_a_walk(odd):
    names = dict(records(odd.syscall_names, "number", "name"))
    want, n_dropped = paired_calls(records(odd.kernel_events, "trace_id", "ts", "event", "pid", "number"), names)
    calls, dropped = syscalls(odd.kernel_events, odd.syscall_names)
    rows = calls.collect()
    assert len(rows) == len(want) and {(r.trace_id, r.tid, r.ts, r.number): r.dur for r in rows} == want
    assert all(r.name == names[r.number] for r in rows) and dropped.count() == n_dropped


def kernel(spark, rows):
    names = [c.split()[0] for c in SCHEMAS["kernel_events"].split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], SCHEMAS["kernel_events"])


def test_lost_exits_and_calls_without_a_return(spark):
    rows = [dict(trace_id=1, pid=5, ts=t, event=f"sys_{e}", number=n) for t, e, n in [
        (10, "enter", 1), (20, "enter", 1), (25, "exit", 1), (30, "enter", 2), (31, "exit", 2), (31, "enter", None), (40, "enter", 1), (40, "exit", 1),
        (50, "enter", 1), (60, "enter", None), (61, "exit", 1), (70, "enter", 9), (71, "exit", 9)]]
    names = spark.createDataFrame([(1, "sys_read"), (2, "sys_rt_sigreturn")], "number long, name string")
    calls, dropped = syscalls(kernel(spark, rows + rows[:2]), names)
    assert records(calls, "ts", "dur") == {(10, -1), (20, 5), (30, 0), (40, 0), (50, -1)}
    assert records(dropped, "ts") == {(31,), (61,), (71,)}


def test_memory_records_equal_a_walk(odd):
    exits = defaultdict(list)
    for trace, ts, pid, tid in records(odd.process_records.filter("kind = 'exit'"), "trace_id", "ts", "pid", "tid"):
        if pid == tid:
            exits[trace, pid].append(ts)
    owner, want, without = {}, [], 0
    rows = records(odd.kernel_events.filter("event = 'rss_stat'"), "trace_id", "ts", "pid", "mm_id", "curr", "member", "size")
    for trace, ts, pid, mm, curr, member, size in sorted((r for r in rows if r[6] is not None and r[6] >= 0), key=lambda r: (r[0], r[1], not r[4], r[2])):
        who = pid
        if mm is not None and curr is not None:
            if curr:
                owner[trace, mm] = pid, ts
            else:
                who, since = owner.get((trace, mm), (None, None))
                if who is None or who == pid or any(since < t <= ts for t in exits[trace, who]):
                    owner.pop((trace, mm), None)
                    without += 1
                    continue
        kinds = {0: "rss.file", 1: "rss.anon", 2: "swap", 3: "rss.shmem", 4: "unreclaimable"}
        want.append((trace, ts, pid, mm, who, kinds.get(member, "unknown"), size))
    credited, rejected = credited_memory(odd.kernel_events, odd.process_records)
    by_text = lambda rows: sorted(map(str, rows))
    assert by_text(tuple(r) for r in credited.collect()) == by_text(want)
    told = rejected.agg(F.sum("n_bad_sizes"), F.sum("n_without_owner")).first()
    assert tuple(told) == (sum(r[6] is not None and r[6] < 0 for r in rows), without)


def test_an_address_space_outlives_no_owner(spark):
    row = lambda ts, pid, curr: dict(trace_id=1, ts=ts, event="rss_stat", pid=pid, mm_id=7, curr=curr, member=1, size=ts)
    events = kernel(spark, [row(1, 2, False), row(2, 5, True), row(3, 2, False), row(5, 2, False), row(6, 3, False), row(7, 5, True), row(8, 5, False), row(9, 2, False)])
    exits = spark.createDataFrame([(1, 4, "exit", 5, 5), (1, 3, "exit", 5, 6)], "trace_id long, ts long, kind string, pid long, tid long")
    assert records(credited_memory(events, exits)[0], "ts", "owner_pid") == {(2, 5), (3, 5), (7, 5)}


def test_a_victim_that_no_other_table_knows_keeps_its_row(spark, tmp_path):
    events = kernel(spark, [dict(trace_id=1, ts=9, event="lowmemory_kill", pid=77, reason=r) for r in (None, 8, 1500, 2000, -1)])
    events.write.parquet(str(tmp_path / "kernel_events.parquet"))
    for name in ("process_records", "counter_samples"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = low_memory_kills(spark, str(tmp_path)).collect()
    assert sorted(r.kill_reason for r in rows) == ["LOW_MEM", "UNKNOWN", "UNKNOWN", "UNKNOWN", "VENDOR_REASON"]
    assert all((r.pid, r.process_name, r.oom_score_adj, r.rss_swap) == (77, None, None, None) for r in rows)
