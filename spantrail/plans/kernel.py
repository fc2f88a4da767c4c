"""System calls, memory records and low-memory kills from raw kernel records.

All three resolve a record by what other records of the same thread, address space or process said
around its time. The lookups run per key and minute, so one busy thread is many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spantrail.operators.intervals import DEFAULT_KEY_CHUNK_NS, asof_backward, lead_across_chunks
from spantrail.plans.counters import import_counters, rss_timeline
from spantrail.plans.processes import process_lifetimes
from spantrail.session import materialize
from spantrail.sources.corpus import Corpus

NEVER_RETURNS = "sys_rt_sigreturn"
MEMORY_KINDS = ["rss.file", "rss.anon", "swap", "rss.shmem", "unreclaimable"]
# Reason codes of the low-memory killer, from 0; 1000 to 1999 belong to vendors.
KILL_REASONS = ["PRESSURE_AFTER_KILL", "NOT_RESPONDING", "LOW_SWAP_AND_THRASHING", "LOW_MEM_AND_SWAP",
                "LOW_MEM_AND_THRASHING", "DIRECT_RECL_AND_THRASHING", "LOW_MEM_AND_SWAP_UTIL",
                "LOW_FILECACHE_AFTER_THRASHING", "LOW_MEM", "DIRECT_RECL_STUCK"]


def _first_after(left: DataFrame, right: DataFrame, keys: list[str], left_id: list[str], name: str) -> DataFrame:
    """Add ``name``: the earliest ``ts`` of ``right`` with equal ``keys`` that is later than the row's own."""
    back = asof_backward(left.withColumn("ts", -F.col("ts") - 1), right.select(*keys, (-F.col("ts")).alias("ts")), keys, [],
                         left_id, setting_ns=DEFAULT_KEY_CHUNK_NS)
    return back.withColumn("ts", -F.col("ts") - 1).withColumn(name, -F.col("asof_ts")).drop("asof_ts")


# System calls ------------------------------------------------------------------------------

def syscalls(kernel_events: DataFrame, names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(calls, dropped_exits)``: system calls paired with their returns.

    A call (``trace_id, tid, ts, number, dur, name``) ends at the next exit of its thread and number, but
    no later than the thread's next call; without one, at such an exit at its own time; else ``dur`` is
    -1. ``sys_rt_sigreturn`` never returns and has ``dur`` 0. Calls without a name are left out.
    ``dropped_exits`` are the exits (``trace_id, tid, ts, number``) that end no call.
    """
    thread, call = ["trace_id", "tid"], ["trace_id", "tid", "number"]
    records = materialize(kernel_events.filter(F.col("event").isin("sys_enter", "sys_exit")).select(
        "event", "trace_id", F.col("pid").alias("tid"), "ts", "number").distinct())
    enters = records.filter(F.col("event") == "sys_enter").drop("event")
    exits = records.filter((F.col("event") == "sys_exit") & F.col("number").isNotNull()).drop("event")

    entered = lead_across_chunks(enters.select(*thread, "ts").distinct(), thread, ["ts"], ["ts"], DEFAULT_KEY_CHUNK_NS)
    named = enters.join(names.filter(F.col("name").isNotNull()).select("number", "name"), "number")
    limited = named.join(entered.select(*thread, "ts", "next_ts"), [*thread, "ts"])
    found = _first_after(limited, exits, call, ["name"], "exit_ts")
    at_once = exits.select(*call, "ts", F.lit(True).alias("at_once"))
    in_time = F.col("exit_ts").isNotNull() & (F.col("next_ts").isNull() | (F.col("exit_ts") <= F.col("next_ts")))
    end = (F.when(F.col("name") == NEVER_RETURNS, F.lit(None)).when(in_time, F.col("exit_ts"))
           .when(F.col("at_once"), F.col("ts")))
    ended = found.join(at_once, [*call, "ts"], "left").withColumn("end", end)
    calls = ended.select(*thread, "ts", "number", F.when(F.col("name") == NEVER_RETURNS, 0).otherwise(
        F.coalesce(F.col("end") - F.col("ts"), F.lit(-1))).cast("bigint").alias("dur"), "name")
    used = ended.filter(F.col("end").isNotNull()).select(*call, F.col("end").alias("ts"))
    every_exit = records.filter(F.col("event") == "sys_exit").drop("event")
    return calls, every_exit.join(used, [*call, "ts"], "left_anti")


def syscall_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """System calls as named slices per thread."""
    c = Corpus(spark, data_dir)
    return syscalls(c.kernel_events, c.syscall_names)[0]


# Memory records ----------------------------------------------------------------------------

def credited_memory(kernel_events: DataFrame, process_records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(credited, rejected)``: memory counts with the process that owns the address space.

    A process that logs a change of its own memory (``curr``) is remembered as the owner of that
    ``mm_id``. Changes logged by others go to the remembered owner, until one can't be: its owner has
    exited since, or is the logging process itself. Then the ``mm_id`` has no owner up to the next record
    of an own change. Records without ``mm_id`` or ``curr`` go to the process that logged them.
    ``rejected`` counts per trace what was dropped: ``n_bad_sizes`` and ``n_without_owner``.
    """
    space = ["trace_id", "mm_id"]
    records = kernel_events.filter(F.col("event") == "rss_stat").select(
        "trace_id", "ts", "pid", "mm_id", "curr", "member", "size").distinct()
    records = materialize(records.withColumn("row", F.monotonically_increasing_id()))
    good = records.filter(F.col("size") >= 0)
    plain = good.filter(F.col("mm_id").isNull() | F.col("curr").isNull()).withColumn("owner_pid", F.col("pid"))
    own = good.filter("curr and mm_id is not null").withColumn("owner_pid", F.col("pid"))

    exits = process_records.filter((F.col("kind") == "exit") & (F.col("tid") == F.col("pid"))).select("trace_id", "pid", "ts").distinct()
    owners = _first_after(own.select(*space, "ts", "pid").distinct(), exits, ["trace_id", "pid"], ["mm_id"], "exit_ts")
    # Every change by others since the same own change asks the same owner, so the first that fails
    # ends its ownership for the later ones too.
    others = asof_backward(good.filter("not curr and mm_id is not null"), owners, space, ["pid", "exit_ts"], ["row"], tie=["pid"],
                           setting_ns=DEFAULT_KEY_CHUNK_NS)
    failed = (F.col("asof_pid") == F.col("pid")) | (F.col("asof_exit_ts") <= F.col("ts"))
    others = materialize(others.filter(F.col("asof_ts").isNotNull()).withColumn("place", F.struct("ts", "pid")).withColumn(
        "failed", F.coalesce(failed, F.lit(False))))
    ends = others.filter("failed").groupBy(*space, "asof_ts").agg(F.min("place").alias("gone"))
    kept = others.join(ends, [*space, "asof_ts"], "left").filter(F.col("gone").isNull() | (F.col("place") < F.col("gone")))

    columns = ["row", "trace_id", "ts", "pid", "mm_id", "owner_pid", "member", "size"]
    credited = materialize(plain.select(columns).unionByName(own.select(columns)).unionByName(
        kept.withColumn("owner_pid", F.col("asof_pid")).select(columns)))
    told = records.join(credited.select("row", F.lit(True).alias("credited")), "row", "left")
    bad = F.col("size").isNull() | (F.col("size") < 0)
    rejected = told.groupBy("trace_id").agg(
        F.count(F.when(F.col("size") < 0, 1)).alias("n_bad_sizes"),
        F.count(F.when(~bad & F.col("credited").isNull(), 1)).alias("n_without_owner"))
    counter = F.coalesce(F.get(F.array(*map(F.lit, MEMORY_KINDS)), F.col("member")), F.lit("unknown"))
    return credited.select("trace_id", "ts", "pid", "mm_id", "owner_pid", counter.alias("counter"), F.col("size").alias("value")), rejected


def rss_event_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memory records, each credited to the process that owns the address space it changed."""
    c = Corpus(spark, data_dir)
    return credited_memory(c.kernel_events, c.process_records)[0]


# Low-memory kills --------------------------------------------------------------------------

def low_memory_kills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every low-memory kill with its victim, the reason and the memory the victim held.

    The victim's score and memory are the latest known at the kill; a victim that no other table
    mentions keeps its row, with nulls.
    """
    c = Corpus(spark, data_dir)
    kills = c.kernel_events.filter(F.col("event") == "lowmemory_kill").distinct().select(
        "trace_id", "ts", "pid", "reason", F.col("oom_score_adj").cast("bigint").alias("score"))
    kills = materialize(kills.withColumn("row", F.monotonically_increasing_id()))
    counters = materialize(import_counters(c.counter_samples)[0].filter(F.col("pid").isNotNull()))
    process = ["trace_id", "pid"]

    lives = process_lifetimes(c.process_records).select(*process, "start_ts", "end_ts", "process_name")
    alive = (F.coalesce(F.col("start_ts") <= F.col("ts"), F.lit(True)) & F.coalesce(F.col("ts") <= F.col("end_ts"), F.lit(True)))
    latest = F.max_by(F.struct("process_name", "start_ts"), F.coalesce("start_ts", F.lit(-(2 ** 63))))
    victims = kills.join(lives, process).filter(alive).groupBy("row").agg(latest.alias("victim"))

    scores = counters.filter(F.col("name") == "oom_score_adj").select(*process, "ts", "value")
    known = asof_backward(kills, scores, process, ["value"], ["row"], tie=["value"], setting_ns=DEFAULT_KEY_CHUNK_NS)
    known = known.select(*kills.columns, F.coalesce("score", F.col("asof_value").cast("bigint")).alias("oom_score_adj"))
    held = asof_backward(known, rss_timeline(counters).select(*process, "ts", "rss_swap"), process, ["rss_swap"], ["row"],
                         setting_ns=DEFAULT_KEY_CHUNK_NS)
    reason = F.coalesce(F.get(F.array(*map(F.lit, KILL_REASONS)), F.col("reason")),
                        F.when(F.col("reason").between(1000, 1999), "VENDOR_REASON").otherwise("UNKNOWN"))
    return held.join(victims, "row", "left").select(
        "trace_id", "ts", "pid", "victim.process_name", "victim.start_ts", "oom_score_adj", reason.alias("kill_reason"),
        F.col("asof_rss_swap").alias("rss_swap"))
