"""Process lifetimes checked against a plain Python reading of the lifetime rules."""

import os

import pandas as pd

KIND = {"fork": 0, "snapshot": 1, "rename": 2, "exit": 3}


def simulate(rec: pd.DataFrame) -> set:
    rec = rec.drop_duplicates()
    out = set()
    for (trace, pid), g in rec.groupby(["trace_id", "pid"]):
        g = g.assign(_k=g.kind.map(KIND)).sort_values(["ts", "_k", "tid", "process_name", "thread_name"],
                                                      na_position="first")
        lifetimes, cur, saw_exit = [], None, False
        for r in g.itertuples():
            main_fork = r.kind == "fork" and r.tid == r.pid
            if cur is None or (main_fork and saw_exit):
                cur = {"start": r.ts if r.kind == "fork" else None, "end": None, "ppid": None, "uid": None,
                       "name": None, "tids": set()}
                lifetimes.append(cur)
                saw_exit = False
            if r.kind == "exit":
                if cur["end"] is None:
                    cur["end"] = r.ts
                saw_exit = True
            elif main_fork:
                saw_exit = False
            for col, key in (("ppid", "ppid"), ("uid", "uid"), ("process_name", "name")):
                v = getattr(r, col)
                if not pd.isna(v):
                    cur[key] = v
            cur["tids"].add(r.tid)
        for lt in lifetimes:
            out.add((int(trace), int(pid), lt["start"], lt["end"], None if lt["ppid"] is None else int(lt["ppid"]),
                     None if lt["uid"] is None else int(lt["uid"]), lt["name"], len(lt["tids"])))
    return out


def test_a_reused_thread_id_keeps_no_foreign_name(spark, tmp_path):
    from spantrail.plans.critical import redact_by_package
    from spantrail.sources.corpus import SCHEMAS as schemas

    def write(table, rows):
        columns = [c.split()[0] for c in schemas[table].replace("ARRAY<", "ARRAY").split(", ")]
        values = [tuple(r.get(c) for c in columns) for r in rows]
        spark.createDataFrame(values, schemas[table]).write.parquet(f"{tmp_path}/{table}.parquet")

    # Made-up records: process 10 of one app exits and its id goes to another app.
    person = {"trace_id": 1, "pid": 10, "tid": 10, "ppid": 1, "uid": 10001}
    write("process_records", [person | {"ts": 0, "kind": "fork", "process_name": "com.mine"}, person | {"ts": 100, "kind": "exit"},
                              person | {"ts": 200, "kind": "fork", "process_name": "com.other", "uid": 10002}])
    switch = {"trace_id": 1, "cpu": 0, "event": "sched_switch", "common_pid": 0, "prev_prio": 120, "next_prio": 120, "prev_state": "S"}
    into = {"prev_pid": 0, "prev_comm": "swapper/0", "next_pid": 10}
    out = {"prev_pid": 10, "next_pid": 0, "next_comm": "swapper/0"}
    write("sched_events", [switch | into | {"ts": 50, "next_comm": "mine"}, switch | out | {"ts": 60, "prev_comm": "mine"},
                           switch | into | {"ts": 250, "next_comm": "secret"}, switch | out | {"ts": 260, "prev_comm": "secret"}])
    write("trace_events", [])
    runs = redact_by_package(spark, str(tmp_path), "com.mine").where("kind = 'run'").collect()
    assert {(r.ts, r.pid, r.tid, r.name) for r in runs} == {(50, 10, 10, "mine"), (250, None, -1, None)}
