"""Critical paths over thread wakeups, startup breakdowns and per-app redaction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spantrail.functions.text import glob
from spantrail.operators.intervals import interval_join, merge_intervals, sweep_segments
from spantrail.plans.async_flows import app_startups, launch_marks
from spantrail.plans.bounds import close_open, trace_bounds
from spantrail.plans.cpu import attribute_runs, thread_owners
from spantrail.plans.processes import package_of, process_lifetimes, resolve_lifetime
from spantrail.plans.sched import irq_intervals, sched_runs, thread_states, transition_order
from spantrail.plans.slice_reports import flatten_slices
from spantrail.plans.slices import build_slices, distinct_events
from spantrail.session import checkpoint_dir, materialize
from spantrail.sources.corpus import Corpus


def waker_states(states: DataFrame) -> DataFrame:
    """Thread states with ``end`` and, for sleeping states, the thread whose wakeup ended them."""
    w = Window.partitionBy("trace_id", "tid").orderBy(*transition_order())
    return states.withColumn("woken_by", F.when(F.lead("state").over(w).isin("R", "R+"),
                                                F.lead("waker_tid").over(w)))


def critical_path(roots: DataFrame, states: DataFrame) -> DataFrame:
    """Split each root interval (``trace_id, root_seq, tid, ts, end``) into the work that ended
    its waits: running time of the thread itself, and for each sleep ended by another thread's
    wakeup, that thread's time over the same span, followed recursively. Sleeps with no known
    waker and runnable waits stay on the waiting thread with their state. Chains end by themselves,
    as none holds a thread twice."""
    checkpoint_dir(roots.sparkSession)
    # The state table is joined in every round, so it is written once.
    st = materialize(states.select("trace_id", "tid", "ts", "end", "state", "woken_by"))
    # Each work item carries the threads it was handed through; a wakeup from a thread already
    # on that chain (inconsistent records can form such cycles) is not followed again.
    work = roots.select("trace_id", "root_seq", "tid", "ts", "end", F.lit(0).alias("hops"),
                        F.array(F.col("tid")).alias("chain")).checkpoint()
    finished = []
    while not work.isEmpty():
        pieces = interval_join(work, st, ["trace_id", "tid"]).select(
            "trace_id", "root_seq", "tid", F.col("ov_ts").alias("ts"), F.col("ov_end").alias("end"), "state",
            "woken_by", "hops", "chain")
        handoff = F.col("state").isin("S", "D", "DK") & F.col("woken_by").isNotNull() & (F.col("woken_by") != 0) \
            & ~F.array_contains(F.col("chain"), F.col("woken_by"))
        finished.append(pieces.filter(~handoff).select("trace_id", "root_seq", "tid", "ts", "end", "state", "hops")
                        .checkpoint())
        work = (pieces.filter(handoff).select("trace_id", "root_seq", F.col("woken_by").alias("tid"), "ts", "end",
                                              (F.col("hops") + 1).alias("hops"),
                                              F.concat("chain", F.array(F.col("woken_by"))).alias("chain"))
                .checkpoint())
    return reduce(lambda a, b: a.unionByName(b), finished) if finished else work.select(
        "trace_id", "root_seq", "tid", "ts", "end", F.lit(None).cast("string").alias("state"), "hops")


def thread_critical_path(spark: SparkSession, data_dir: str, name_glob: str = "postAndWait") -> DataFrame:
    """For each slice matching ``name_glob``, the chain of threads whose work it waited on,
    clipped to the slice: ``trace_id, root_seq, tid, ts, dur, state, hops``."""
    c = Corpus(spark, data_dir)
    bounds = trace_bounds(c)
    s = build_slices(c.trace_events)[0]
    roots = (s.filter(F.coalesce(glob(F.col("name"), name_glob), F.lit(False)) & (F.col("dur") > 0))
             .select("trace_id", F.col("slice_seq").alias("root_seq"), "tid", "ts",
                     (F.col("ts") + F.col("dur")).alias("end")))
    states = waker_states(close_open(thread_states(c.sched_events), bounds))
    out = critical_path(roots, states)
    return out.select("trace_id", "root_seq", "tid", "ts", (F.col("end") - F.col("ts")).alias("dur"), "state",
                      F.col("hops").cast("int"))


def interrupts(sched_events: DataFrame) -> DataFrame:
    """``trace_id, cpu, ts, end``: when each CPU handled interrupts of any kind, nested ones merged."""
    kinds = [irq_intervals(sched_events, f"{kind}_entry", f"{kind}_exit") for kind in ("irq_handler", "softirq")]
    handled = kinds[0].unionByName(kinds[1]).withColumn("end", F.col("ts") + F.col("dur"))
    return merge_intervals(handled, ["trace_id", "cpu"]).select("trace_id", "cpu", "ts", "end")


# Slice names that stand for I/O in a startup breakdown.
IO_SLICE_NAMES = ["readFile", "sqlite query"]


def app_startup_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every moment of each app startup attributed to one reason on the launching thread:
    ``io`` for I/O slices, else the name of the innermost other slice, else ``interrupt`` where one
    held the CPU that the thread ran on, else the thread state (``running``, ``runnable``,
    ``sleeping``, ``blocked``), else ``unknown``."""
    c = Corpus(spark, data_dir)
    bounds = trace_bounds(c)
    ev = distinct_events(c.trace_events)
    marks = launch_marks(build_slices(ev, deduplicated=True)[0])
    starts = app_startups(spark, data_dir, marks)
    launch = (marks.filter(F.col("name").startswith("launching: ") & (F.col("dur") >= 0))
              .select("trace_id", "pid", "tid", F.col("slice_seq").alias("launch_seq"), "ts"))
    st = starts.join(launch, ["trace_id", "ts"]).withColumn("end", F.col("ts") + F.col("dur"))
    w = Window.partitionBy("trace_id", "startup_id").orderBy("launch_seq")
    st = materialize(st.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r"))
    # Slices of a thread depend on its own events only, so those of other threads are not built again.
    tracks = st.select("trace_id", "pid", "tid").distinct()
    own = build_slices(ev.join(tracks, ["trace_id", "pid", "tid"], "left_semi"), deduplicated=True)[0]
    slices = materialize(own.drop("cat", "args"))
    flat = flatten_slices(close_open(slices, bounds),
                          bounds.select("trace_id", F.col("start_ts").alias("start"), F.col("end_ts").alias("end_w")))
    win = st.select("trace_id", "pid", "tid", "startup_id", "launch_seq", F.col("ts").alias("s_ts"),
                    F.col("end").alias("s_end"))
    pieces = interval_join(win, flat.withColumn("end", F.col("ts") + F.col("dur")).select(
        "trace_id", "pid", "tid", "ts", "end", "slice_seq"), ["trace_id", "pid", "tid"], left_span=("s_ts", "s_end"))
    owners = slices.select("trace_id", "slice_seq", F.col("name").alias("owner_name"))
    pieces = materialize(pieces.select("trace_id", "tid", "startup_id", "launch_seq", "slice_seq", F.col("ov_ts").alias("ts"),
                                       F.col("ov_end").alias("end")).join(owners, ["trace_id", "slice_seq"], "left"))
    by_slice = pieces.filter(F.col("slice_seq").isNotNull() & (F.col("slice_seq") != F.col("launch_seq")))
    rest = pieces.filter(F.col("slice_seq").isNull() | (F.col("slice_seq") == F.col("launch_seq")))
    states = close_open(thread_states(c.sched_events), bounds).select("trace_id", "tid", "ts", "end", "state", "cpu")
    rs = materialize(interval_join(rest, states, ["trace_id", "tid"]).select(
        "trace_id", "startup_id", "cpu", F.col("ov_ts").alias("ts"), F.col("ov_end").alias("end"),
        F.when(F.col("state") == "Running", "running").when(F.col("state").isin("R", "R+"), "runnable")
        .when(F.col("state") == "S", "sleeping").when(F.col("state").isin("D", "DK"), "blocked")
        .otherwise(F.lower(F.col("state"))).alias("reason")))
    hits = interval_join(rs.filter(F.col("reason") == "running"), interrupts(c.sched_events), ["trace_id", "cpu"]).select(
        "trace_id", "startup_id", F.col("ov_ts").alias("ts"), F.col("ov_end").alias("end"), F.lit(True).alias("value"))
    labelled = by_slice.select("trace_id", "startup_id", "ts", "end",
                               F.when(F.col("owner_name").isin(*IO_SLICE_NAMES), "io")
                               .otherwise(F.concat(F.lit("slice:"), F.col("owner_name"))).alias("reason"))
    parts = labelled.unionByName(rs.drop("cpu"))
    # Whatever no part covers is unknown; the sweep finds it between the others.
    launches = st.filter(F.col("end") > F.col("ts")).select("trace_id", "startup_id", "ts", "end", F.lit(True).alias("value"))
    pieces = sweep_segments({"launch": launches, "reason": parts.withColumnRenamed("reason", "value"), "interrupt": hits},
                            ["trace_id", "startup_id"])
    return pieces.select("trace_id", "startup_id", "ts", (F.col("end") - F.col("ts")).alias("dur"),
                         F.when(F.col("interrupt"), "interrupt").otherwise(F.coalesce("reason", F.lit("unknown"))).alias("reason"))


def redact_by_package(spark: SparkSession, data_dir: str, package: str | None = None) -> DataFrame:
    """One app's view of the corpus: its processes' trace events are kept as they are, and
    scheduling runs of every other thread are merged into one synthetic thread per CPU
    (``tid = -1 - cpu``, no name). Without ``package``, the package with the most process
    lifetimes is used (ties: the smallest name)."""
    c = Corpus(spark, data_dir)
    lt = process_lifetimes(c.process_records).withColumn("package", package_of(F.col("process_name"), F.col("uid")))
    if package is None:
        top = (lt.filter(F.col("package").isNotNull()).groupBy("package").count()
               .orderBy(F.desc("count"), "package").limit(1).select("package"))
    else:
        top = spark.createDataFrame([(package,)], "package string")
    mine = lt.join(top, "package", "left_semi")
    ev = distinct_events(c.trace_events, ["trace_id", "pid"]).filter(F.col("ph") != "M")
    kept = resolve_lifetime(ev.select("trace_id", "seq", "pid", "tid", "ts", "dur", "name"), mine,
                            keep=("start_ts",)).filter(F.col("resolved"))
    events = kept.select(F.lit("event").alias("kind"), "trace_id", "ts", "dur", "pid", "tid", "name",
                         F.lit(None).cast("int").alias("cpu"))
    runs = sched_runs(c.sched_events).filter(F.col("tid") != 0)
    # Thread ids are reused, so the owner is the process lifetime that had the thread when the run began.
    owned = attribute_runs(runs, thread_owners(c.process_records))
    own = mine.select(F.col("trace_id").alias("_trace"), F.col("pid").alias("_owner"), F.col("start_ts").alias("_start")).distinct()
    r = owned.join(own, (F.col("trace_id") == F.col("_trace")) & (F.col("pid") == F.col("_owner"))
                   & F.col("start_ts").eqNullSafe(F.col("_start")), "left")
    mine_run = F.col("_owner").isNotNull()
    runs_out = r.select(F.lit("run").alias("kind"), "trace_id", "ts", "dur",
                        F.when(mine_run, F.col("_owner")).alias("pid"),
                        F.when(mine_run, F.col("tid")).otherwise(-1 - F.col("cpu")).alias("tid"),
                        F.when(mine_run, F.col("comm")).alias("name"), "cpu")
    return events.unionByName(runs_out)
