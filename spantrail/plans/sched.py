"""Scheduler tables and analyses.

* ``sched_runs``: context switches become per-CPU runs (who ran, for how long, how it ended).
* ``thread_states``: switches and wakeups become each thread's timeline of Running, runnable
  (R, R+) and sleeping/blocked states.

Both are window jobs partitioned by ``(trace_id, cpu)`` and ``(trace_id, tid)``, one shuffle
each; duplicate records are dropped within that same shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spantrail.operators.intervals import chunk_ns_for, chunked_running_sum, explode_bins, lead_across_chunks, spread_by_keys
from spantrail.plans.bounds import close_open, trace_bounds
from spantrail.sources.corpus import Corpus

# Readable names of kernel thread-state codes.
STATE_LABELS = {
    "Running": "Running",
    "R": "Runnable",
    "R+": "Runnable (Preempted)",
    "S": "Sleeping",
    "D": "Uninterruptible Sleep",
    "DK": "Uninterruptible Sleep (Wake Kill)",
    "I": "Idle",
    "T": "Stopped",
    "X": "Dead",
}


SWITCH_FIELDS = ["trace_id", "ts", "cpu", "prev_comm", "prev_pid", "prev_prio", "prev_state", "next_comm",
                 "next_pid", "next_prio"]
TRANSITION_FIELDS = ["trace_id", "ts", "cpu", "event", "common_pid", "prev_pid", "prev_state", "next_pid",
                     "target_pid", "in_irq"]


def cpu_chunk_ns(df: DataFrame) -> int | None:
    """Chunk length for per-CPU windows (``spantrail.sched.chunkSeconds`` or the size rule)."""
    return chunk_ns_for(df, "spantrail.sched.chunkSeconds")


def sched_runs(sched_events: DataFrame) -> DataFrame:
    """One row per context switch: the run of ``next_pid`` on that CPU until the next switch.

    Columns ``trace_id, cpu, ts, dur, tid, comm, priority, end_state, chain_break``. The last run
    of a CPU has ``dur = -1`` and null ``end_state``/``chain_break``. ``chain_break`` is true when
    the switch ending a run names a different outgoing thread (switch records were lost).
    """
    # Only the switch fields are read; copies of a record agree on all of them.
    switches = sched_events.filter(F.col("event") == "sched_switch").select(*SWITCH_FIELDS)
    order = ["ts", "prev_pid", "next_pid", "prev_state", "next_prio"]
    chunk_ns = cpu_chunk_ns(switches)
    if chunk_ns:
        d = switches.withColumn("_c", F.floor(F.col("ts") / F.lit(chunk_ns))).repartition(
            "trace_id", "cpu", "_c").dropDuplicates().drop("_c")
        n = lead_across_chunks(d, ["trace_id", "cpu"], order, ["ts", "prev_state", "prev_pid"], chunk_ns)
        nxt_ts, nxt_state, nxt_prev = F.col("next_ts"), F.col("next_prev_state"), F.col("next_prev_pid")
        sw = n
    else:
        sw = spread_by_keys(switches, ["trace_id", "cpu"]).dropDuplicates()
        w = Window.partitionBy("trace_id", "cpu").orderBy(*order)
        nxt_ts, nxt_state, nxt_prev = F.lead("ts").over(w), F.lead("prev_state").over(w), F.lead("prev_pid").over(w)
    return sw.select(
        "trace_id", "cpu", "ts",
        F.coalesce(nxt_ts - F.col("ts"), F.lit(-1)).alias("dur"),
        F.col("next_pid").alias("tid"), F.col("next_comm").alias("comm"), F.col("next_prio").alias("priority"),
        nxt_state.alias("end_state"),
        F.when(nxt_ts.isNotNull(), nxt_prev != F.col("next_pid")).alias("chain_break"))


def thread_states(sched_events: DataFrame) -> DataFrame:
    """Each thread's state timeline: ``trace_id, tid, ts, dur, state, cpu, waker_tid, irq_wake``.

    Transitions per thread are ordered by time, then switch-out before wake before switch-in. A
    switch-in starts Running on its CPU, a switch-out starts the outgoing ``prev_state``, and a
    wakeup starts R unless the thread is already Running or runnable. A state lasts until the
    next accepted transition; the last one is open (``dur = -1``). Thread 0 (idle) is left out.
    """
    ev = (sched_events.filter(F.col("event").isin("sched_switch", "sched_waking", "sched_wakeup_new"))
          .select(*TRANSITION_FIELDS))
    sw = F.col("event") == "sched_switch"
    out_t = F.struct(F.col("prev_pid").alias("tid"), F.lit(0).alias("kind"), F.col("prev_state").alias("state"),
                     F.lit(None).cast("int").alias("cpu"), F.lit(None).cast("bigint").alias("waker_tid"),
                     F.lit(None).cast("boolean").alias("irq_wake"))
    in_t = F.struct(F.col("next_pid").alias("tid"), F.lit(2).alias("kind"), F.lit("Running").alias("state"),
                    F.col("cpu").alias("cpu"), F.lit(None).cast("bigint").alias("waker_tid"),
                    F.lit(None).cast("boolean").alias("irq_wake"))
    wake_t = F.struct(F.col("target_pid").alias("tid"), F.lit(1).alias("kind"), F.lit("R").alias("state"),
                      F.lit(None).cast("int").alias("cpu"), F.col("common_pid").alias("waker_tid"),
                      F.col("in_irq").alias("irq_wake"))
    tr = (ev.select("trace_id", "ts", F.col("cpu").alias("src_cpu"), F.col("common_pid").alias("src_pid"),
                    F.explode(F.when(sw, F.array(out_t, in_t)).otherwise(F.array(wake_t))).alias("t"))
          .select("trace_id", "ts", "src_cpu", "src_pid", "t.*")
          .filter(F.col("tid").isNotNull() & (F.col("tid") != 0)))
    order = ["ts", "kind", "src_cpu", "src_pid", "state"]
    chunk_ns = thread_chunk_ns(ev)
    if chunk_ns:
        return _thread_states_chunked(tr, order, chunk_ns)
    tr = spread_by_keys(tr, ["trace_id", "tid"]).dropDuplicates()
    w = Window.partitionBy("trace_id", "tid").orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    is_sw = F.col("kind") != 1
    # The state is wrapped so a switch-out with an unknown (null) state still counts as the
    # latest switch.
    tr = (tr.withColumn("_sw", F.last(F.when(is_sw, F.struct(F.col("state").alias("s"))), ignorenulls=True)
                        .over(before))
          .withColumn("_sw_state", F.col("_sw.s"))
          .withColumn("_grp", F.sum(F.when(is_sw, 1).otherwise(0)).over(
              w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    wg = Window.partitionBy("trace_id", "tid", "_grp").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    tr = tr.withColumn("_wakes_before", F.coalesce(F.sum(F.when(~is_sw, 1).otherwise(0)).over(wg), F.lit(0)))
    accepted = is_sw | ((F.col("_wakes_before") == 0) &
                        (F.col("_sw_state").isNull() | ~F.col("_sw_state").isin("Running", "R", "R+")))
    tr = tr.drop("_sw")
    st = tr.filter(accepted)
    w2 = Window.partitionBy("trace_id", "tid").orderBy(*order)
    return st.select("trace_id", "tid", "ts",
                     F.coalesce(F.lead("ts").over(w2) - F.col("ts"), F.lit(-1)).alias("dur"),
                     "state", "cpu", "waker_tid", "irq_wake")


def thread_chunk_ns(df: DataFrame) -> int | None:
    """Chunk length for per-thread windows (``spantrail.threads.chunkSeconds`` or the size rule)."""
    return chunk_ns_for(df, "spantrail.threads.chunkSeconds")


def _thread_states_chunked(tr: DataFrame, order: list[str], chunk_ns: int) -> DataFrame:
    """:func:`thread_states` per ``(thread, time chunk)``.

    Inside a chunk the latest switch and the wakeups since it come from windows; a chunk whose
    first rows have no switch before them in the chunk takes, from a per-chunk summary, the
    state of the latest switch in earlier chunks and the number of wakeups since that switch.
    """
    keys = ["trace_id", "tid"]
    ck = [*keys, "_chunk"]
    tr = (tr.withColumn("_chunk", F.floor(F.col("ts") / F.lit(chunk_ns)).cast("bigint"))
          .repartition(*ck).dropDuplicates())
    is_sw = F.col("kind") != 1
    w = Window.partitionBy(*ck).orderBy(*order)
    tr = (tr.withColumn("_lsw", F.last(F.when(is_sw, F.struct(F.col("state").alias("s"))), ignorenulls=True)
                        .over(w.rowsBetween(Window.unboundedPreceding, -1)))
          .withColumn("_lgrp", F.sum(is_sw.cast("int")).over(w.rowsBetween(Window.unboundedPreceding,
                                                                            Window.currentRow))))
    wg = Window.partitionBy(*ck, "_lgrp").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    tr = tr.withColumn("_lwb", F.coalesce(F.sum((~is_sw).cast("int")).over(wg), F.lit(0)))
    n_sw = F.sum(is_sw.cast("int")).over(Window.partitionBy(*ck))
    tr = tr.withColumn("_nsw", n_sw)
    summary = tr.groupBy(*ck).agg(
        F.max_by(F.when(is_sw, F.struct(F.col("state").alias("s"))), F.when(is_sw, F.struct(*order)))
        .alias("_last_sw"),
        F.sum((~is_sw).cast("int")).alias("_wakes"),
        F.sum(F.when(~is_sw & (F.col("_lgrp") == F.col("_nsw")) & (F.col("_nsw") > 0), 1).otherwise(0))
        .alias("_trailing"))
    wc = Window.partitionBy(*keys).orderBy("_chunk")
    prev = wc.rowsBetween(Window.unboundedPreceding, -1)
    summary = (summary.withColumn("_p", F.sum("_wakes").over(wc.rowsBetween(Window.unboundedPreceding,
                                                                              Window.currentRow)))
               .withColumn("_at_sw", F.when(F.col("_last_sw").isNotNull(),
                                            F.struct(F.col("_last_sw").alias("sw"), F.col("_p").alias("p"),
                                                     F.col("_trailing").alias("t"))))
               .withColumn("_carry", F.last("_at_sw", ignorenulls=True).over(prev))
               .withColumn("_p_prev", F.coalesce(F.sum("_wakes").over(prev), F.lit(0)))
               .select(*ck, F.col("_carry.sw").alias("_csw"),
                       F.when(F.col("_carry").isNull(), F.col("_p_prev"))
                       .otherwise(F.col("_carry.t") + F.col("_p_prev") - F.col("_carry.p")).alias("_cw")))
    tr = tr.join(summary, ck)
    before_first_switch = (F.col("_lgrp") - is_sw.cast("int")) == 0
    sw_state = F.when(before_first_switch, F.col("_csw.s")).otherwise(F.col("_lsw.s"))
    wakes_before = F.when(before_first_switch, F.col("_cw") + F.col("_lwb")).otherwise(F.col("_lwb"))
    accepted = is_sw | ((wakes_before == 0) & (sw_state.isNull() | ~sw_state.isin("Running", "R", "R+")))
    st = tr.filter(accepted).select(*keys, *order, "cpu", "waker_tid", "irq_wake")
    n = lead_across_chunks(st, keys, order, ["ts"], chunk_ns, partitioned=True)
    return n.select("trace_id", "tid", "ts",
                    F.coalesce(F.col("next_ts") - F.col("ts"), F.lit(-1)).alias("dur"),
                    "state", "cpu", "waker_tid", "irq_wake")


def sched_switch_to_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-CPU scheduling runs of every trace."""
    return sched_runs(Corpus(spark, data_dir).sched_events)


def thread_state_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-thread state timelines of every trace."""
    return thread_states(Corpus(spark, data_dir).sched_events)


def label_state(col):
    expr = F.col(col)
    out = None
    for code, label in STATE_LABELS.items():
        out = (F.when(expr == code, label) if out is None else out.when(expr == code, label))
    return out.otherwise(expr)


def time_in_state(states: DataFrame) -> DataFrame:
    """Per thread and state: total closed time and integer percent of the thread's total."""
    per = (states.filter(F.col("dur") != -1).groupBy("trace_id", "tid", "state")
           .agg(F.sum("dur").alias("time")))
    total = F.sum("time").over(Window.partitionBy("trace_id", "tid"))
    return (per.withColumn("_tot", total)
            .select("trace_id", "tid", "state", label_state("state").alias("state_label"), "time",
                    F.when(F.col("_tot") > 0, F.expr("(time * 100) div _tot")).cast("bigint").alias("percent")))


def sched_time_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per thread, the time and integer percent spent in each scheduling state."""
    return time_in_state(thread_states(Corpus(spark, data_dir).sched_events))


def thread_state_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per thread with running, runnable, sleeping, blocked and other time as columns."""
    tis = time_in_state(thread_states(Corpus(spark, data_dir).sched_events))

    def pick(*codes):
        return F.sum(F.when(F.col("state").isin(*codes), F.col("time")).otherwise(0)).cast("bigint")

    known = ["Running", "R", "R+", "S", "D", "DK"]
    out = tis.groupBy("trace_id", "tid").agg(
        pick("Running").alias("running"), pick("R", "R+").alias("runnable"), pick("S").alias("sleeping"),
        pick("D", "DK").alias("blocked"),
        F.sum(F.when(F.col("state").isin(*known), 0).otherwise(F.col("time"))).cast("bigint").alias("other"))
    return out.withColumn("total", F.col("running") + F.col("runnable") + F.col("sleeping") + F.col("blocked")
                          + F.col("other"))


def transition_order() -> list:
    """Order of a thread's states: at equal times those without length come first, and a thread is
    blocked before it is runnable before it runs."""
    step = F.when(F.col("state") == "Running", 2).when(F.col("state").isin("R", "R+"), 1).otherwise(0)
    return [F.col("ts"), F.col("dur") != 0, step]


def wakeup_latency(states: DataFrame) -> DataFrame:
    """Runs preceded by a touching runnable state, with the wait and the thread that woke it."""
    order = transition_order()
    w = Window.partitionBy("trace_id", "tid").orderBy(*order)
    s = states.withColumn("_grp", F.sum(F.when(F.col("state") == "Running", 1).otherwise(0)).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    wg = Window.partitionBy("trace_id", "tid", "_grp").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    good_waker = F.when(F.col("waker_tid").isNotNull() & ~F.coalesce(F.col("irq_wake"), F.lit(False)),
                        F.col("waker_tid"))
    s = s.withColumn("_waker", F.last(good_waker, ignorenulls=True).over(wg))
    s = (s.withColumn("_p_state", F.lag("state").over(w)).withColumn("_p_ts", F.lag("ts").over(w))
         .withColumn("_p_dur", F.lag("dur").over(w)).withColumn("_p_waker", F.lag("_waker").over(w)))
    return (s.filter((F.col("state") == "Running") & F.col("_p_state").isin("R", "R+")
                     & (F.col("_p_dur") >= 0) & (F.col("_p_ts") + F.col("_p_dur") == F.col("ts")))
            .select("trace_id", "tid", "ts", "cpu", F.col("_p_dur").alias("latency"),
                    F.col("_p_state").alias("runnable_state"), F.col("_p_waker").alias("waker_tid")))


def sched_wakeup_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each run of a thread, how long it waited runnable before, and who woke it."""
    return wakeup_latency(thread_states(Corpus(spark, data_dir).sched_events))


def runnable_thread_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step series per trace: runnable threads, threads blocked in D, and busy CPUs.

    Open states and runs are closed at the trace end. Counts are running sums of +1/-1 at
    interval endpoints, computed per time chunk so one long trace is not one task.
    """
    c = Corpus(spark, data_dir)
    bounds = trace_bounds(c)
    st = close_open(thread_states(c.sched_events), bounds)
    runs = close_open(sched_runs(c.sched_events).filter(F.col("tid") != 0), bounds)

    # One pass over each input: every interval yields +1 at its start and -1 at its end, in the
    # column of the count it belongs to.
    is_r = F.col("state").isin("R", "R+").cast("int")
    is_d = F.col("state").isin("D", "DK").cast("int")
    st_d = (st.filter(F.col("state").isin("R", "R+", "D", "DK"))
            .select("trace_id", F.explode(F.array(
                F.struct(F.col("ts").alias("ts"), is_r.alias("r"), is_d.alias("b"), F.lit(0).alias("a")),
                F.struct(F.col("end").alias("ts"), (-is_r).alias("r"), (-is_d).alias("b"), F.lit(0).alias("a"))
            )).alias("x")).select("trace_id", "x.*"))
    run_d = runs.select("trace_id", F.explode(F.array(
        F.struct(F.col("ts").alias("ts"), F.lit(0).alias("r"), F.lit(0).alias("b"), F.lit(1).alias("a")),
        F.struct(F.col("end").alias("ts"), F.lit(0).alias("r"), F.lit(0).alias("b"), F.lit(-1).alias("a"))
    )).alias("x")).select("trace_id", "x.*")
    allv = st_d.unionByName(run_d)
    per_ts = allv.groupBy("trace_id", "ts").agg(F.sum("r").alias("r"), F.sum("b").alias("b"), F.sum("a").alias("a"))
    out = chunked_running_sum(per_ts, ["trace_id"], "ts", ["r", "b", "a"], ["runnable", "blocked_d", "active_cpus"])
    return out.select("trace_id", "ts", F.col("runnable").cast("bigint"), F.col("blocked_d").cast("bigint"),
                      F.col("active_cpus").cast("bigint"))


# Thresholds (ns) above which an interrupt or a real-time run counts as an outlier.
OUTLIER_THRESHOLDS = {"hard_irq": 1_000_000, "soft_irq": 5_000_000, "rt": 5_000_000}


def irq_intervals(sched_events: DataFrame, entry: str, exit_: str) -> DataFrame:
    """Interrupt handler intervals: each entry to the next exit of the same CPU and irq."""
    ev = (sched_events.filter(F.col("event").isin(entry, exit_)).select("trace_id", "ts", "cpu", "event", "irq",
                                                                       "irq_name")
          .repartition("trace_id", "cpu", "irq").dropDuplicates())
    is_exit = F.col("event") == exit_
    w = Window.partitionBy("trace_id", "cpu", "irq").orderBy(F.col("ts").desc(), is_exit.cast("int").desc())
    nxt = F.last(F.when(is_exit, F.col("ts")), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    return (ev.withColumn("_exit_ts", nxt).filter(~is_exit & F.col("_exit_ts").isNotNull())
            .select("trace_id", "cpu", "ts", (F.col("_exit_ts") - F.col("ts")).alias("dur"),
                    F.col("irq_name").alias("name")))


def runtime_outliers(sched_events: DataFrame, top_k: int = 10) -> DataFrame:
    """Longest hard IRQs, soft IRQs and real-time runs per trace with totals per kind."""
    rt = (sched_runs(sched_events).filter((F.col("priority") < 100) & (F.col("dur") != -1))
          .select("trace_id", "cpu", "ts", "dur", F.col("comm").alias("name")))
    kinds = (irq_intervals(sched_events, "irq_handler_entry", "irq_handler_exit").withColumn("kind", F.lit("hard_irq"))
             .unionByName(irq_intervals(sched_events, "softirq_entry", "softirq_exit").withColumn("kind", F.lit("soft_irq")))
             .unionByName(rt.withColumn("kind", F.lit("rt"))))
    thr = F.when(F.col("kind") == "hard_irq", OUTLIER_THRESHOLDS["hard_irq"]).when(
        F.col("kind") == "soft_irq", OUTLIER_THRESHOLDS["soft_irq"]).otherwise(OUTLIER_THRESHOLDS["rt"])
    totals = kinds.groupBy("trace_id", "kind").agg(F.max("dur").alias("max_dur"),
                                                   F.count(F.when(F.col("dur") > thr, 1)).alias("n_over_threshold"))
    order = [F.col("dur").desc(), F.col("ts"), F.col("cpu"), F.col("name")]
    # Top-k in two steps so a trace with one busy kind is not ranked in a single task.
    local = kinds.withColumn("_r", F.row_number().over(Window.partitionBy("trace_id", "kind", "cpu").orderBy(*order)))
    top = local.filter(F.col("_r") <= top_k).withColumn(
        "rank", F.row_number().over(Window.partitionBy("trace_id", "kind").orderBy(*order)))
    return (top.filter(F.col("rank") <= top_k).join(totals, ["trace_id", "kind"])
            .select("trace_id", "kind", F.col("rank").cast("int"), "ts", "dur", "cpu", "name", "max_dur",
                    "n_over_threshold"))


def realtime_runtime_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long hard IRQs, soft IRQs and real-time runs: max, count over threshold, ten longest."""
    return runtime_outliers(Corpus(spark, data_dir).sched_events)


def utilization(runs: DataFrame, bounds: DataFrame, period: int = 1_000_000_000) -> DataFrame:
    """System utilization per bucket of ``period`` ns from each trace's start.

    Busy time of every run is split across the buckets it overlaps; every bucket from 0 to the
    one holding the trace end is reported, empty ones included.
    """
    n_cpus = runs.groupBy("trace_id").agg(F.countDistinct("cpu").alias("n_cpus"))
    busy = close_open(runs.filter(F.col("tid") != 0), bounds).join(
        bounds.select("trace_id", "start_ts"), "trace_id")
    rel = busy.select("trace_id", (F.col("ts") - F.col("start_ts")).alias("a"),
                      (F.col("end") - F.col("start_ts")).alias("b"))
    rel = rel.filter(F.col("b") > F.col("a"))
    parts = explode_bins(rel, "a", "b", period, "bucket").select(
        "trace_id", "bucket",
        (F.least(F.col("b"), (F.col("bucket") + 1) * period) - F.greatest(F.col("a"), F.col("bucket") * period))
        .alias("ns"))
    per = parts.groupBy("trace_id", "bucket").agg(F.sum("ns").alias("unnormalized"))
    grid = (bounds.filter(F.col("start_ts").isNotNull())
            .join(n_cpus, "trace_id")
            .select("trace_id", "start_ts", "n_cpus",
                    F.explode(F.sequence(F.lit(0).cast("bigint"),
                                         F.floor((F.col("end_ts") - F.col("start_ts")) / period).cast("bigint")))
                    .alias("bucket")))
    return (grid.join(per, ["trace_id", "bucket"], "left")
            .select("trace_id", "bucket", (F.col("start_ts") + F.col("bucket") * period).alias("ts"),
                    F.coalesce(F.col("unnormalized"), F.lit(0)).cast("bigint").alias("unnormalized"),
                    (F.coalesce(F.col("unnormalized"), F.lit(0)) / (F.lit(period) * F.col("n_cpus")))
                    .alias("utilization")))


def cpu_utilization_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """System CPU utilization per one-second bucket of each trace."""
    c = Corpus(spark, data_dir)
    return utilization(sched_runs(c.sched_events), trace_bounds(c))



# Per-CPU runs as SQL over ``sched_events``; ties broken as in ``sched_runs``.
SCHED_RUNS_SQL = """
WITH sw AS (SELECT DISTINCT * FROM sched_events WHERE event = 'sched_switch'),
o AS (
  SELECT *, lead(ts) OVER w AS nts, lead(prev_state) OVER w AS nstate, lead(prev_pid) OVER w AS nprev
  FROM sw
  WINDOW w AS (PARTITION BY trace_id, cpu ORDER BY ts, prev_pid NULLS FIRST, next_pid NULLS FIRST,
               prev_state NULLS FIRST, next_prio NULLS FIRST))
SELECT trace_id, cpu, ts, coalesce(nts - ts, -1) AS dur, next_pid AS tid, next_comm AS comm,
       next_prio AS priority, nstate AS end_state, CASE WHEN nts IS NOT NULL THEN nprev <> next_pid END AS chain_break
FROM o
"""


def time_by_end_state(runs: DataFrame, bounds: DataFrame) -> DataFrame:
    """Run time of each CPU by the state its runs ended in; null is the run still going at the end.

    ``share`` is the part of the CPU's run time, null where it did not run.
    """
    closed = close_open(runs.filter(F.col("tid") != 0), bounds)
    by_state = closed.groupBy("trace_id", "cpu", "end_state").agg(
        F.count(F.lit(1)).alias("n_runs"), F.sum(F.col("end") - F.col("ts")).cast("bigint").alias("run_time"))
    whole = F.sum("run_time").over(Window.partitionBy("trace_id", "cpu"))
    return by_state.withColumn("share", F.try_divide(F.col("run_time").cast("double"), whole))


def cpu_time_by_end_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPU run time per CPU grouped by the state each run ended in."""
    c = Corpus(spark, data_dir)
    return time_by_end_state(sched_runs(c.sched_events), trace_bounds(c))
