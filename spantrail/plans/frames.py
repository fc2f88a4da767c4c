"""Frame, journey, input and scroll reports, and counter sample histograms.

Frames are ``Choreographer#doFrame <id>`` slices. A frame's deadline is one vsync period
(``VSYNC_NS``, 60 Hz unless given); overrun is duration minus deadline, and a frame is janky when
its overrun is positive. CPU time comes from the frame thread's Running time inside the frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spantrail.functions.text import normalize_name
from spantrail.operators.aggregates import exact_percentiles
from spantrail.operators.intervals import asof_backward, interval_join, null_safe_join, point_in_interval
from spantrail.plans.bounds import close_open, trace_bounds
from spantrail.plans.sched import thread_states
from spantrail.plans.slice_reports import state_time_per_slice
from spantrail.plans.slices import build_slices, distinct_events
from spantrail.session import materialize
from spantrail.sources.corpus import Corpus

VSYNC_NS = 16_666_667
FRAME_PREFIX = "Choreographer#doFrame "
# CPU-time thresholds (ns) of slow, big and huge frames.
SLOW_NS, BIG_NS, HUGE_NS = 20_000_000, 50_000_000, 200_000_000


def frames_of(slices: DataFrame) -> DataFrame:
    return slices.filter(F.col("name").startswith(FRAME_PREFIX) & (F.col("dur") >= 0)).select(
        "trace_id", "slice_seq", "pid", "tid", "ts", "dur",
        F.expr("try_cast(substring(name, 23) as bigint)").alias("frame_id"))


def frame_table(c: Corpus, vsync: int = VSYNC_NS) -> DataFrame:
    """Per frame: overrun, CPU time, jank flag, jank type and blame."""
    s = build_slices(c.trace_events)[0]
    frames = frames_of(s)
    bounds = trace_bounds(c)
    cpu = (state_time_per_slice(frames, close_open(thread_states(c.sched_events), bounds))
           .filter(F.col("state") == "Running").select("trace_id", "slice_seq", F.col("time").alias("cpu_time")))
    f = frames.join(cpu, ["trace_id", "slice_seq"], "left").withColumn("cpu_time", F.coalesce("cpu_time", F.lit(0)))
    overrun = F.col("dur") - F.lit(vsync)
    jank = overrun > 0
    jank_type = (F.when(~jank, "none").when(F.col("cpu_time") > HUGE_NS, "huge").when(F.col("cpu_time") > BIG_NS, "big")
                 .when(F.col("cpu_time") > SLOW_NS, "slow").otherwise("deadline_missed"))
    blame = F.when(~jank, None).when(F.col("cpu_time") > F.lit(vsync), "app").otherwise("scheduling")
    return f.select("trace_id", "slice_seq", "pid", "tid", "frame_id", "ts", "dur", overrun.alias("overrun"),
                    F.col("cpu_time").cast("bigint"), jank.alias("is_janky"), jank_type.alias("jank_type"),
                    blame.alias("blame"))


def frame_jank_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per frame: overrun against the vsync deadline, jank type and blame, with the process's
    frame-duration percentiles."""
    f = frame_table(Corpus(spark, data_dir))
    pct = exact_percentiles(f, ["trace_id", "pid"], "dur", {"p50_dur": 0.5, "p90_dur": 0.9, "p99_dur": 0.99})
    return f.join(pct, ["trace_id", "pid"])


def journey_jank(spark: SparkSession, data_dir: str, min_unmarked_ns: int = 4_000_000) -> DataFrame:
    """User journeys (``J<NAME>`` slices) with their frames and missed-frame counts.

    Frames belong to a journey when they start inside it on the same process. Journeys of at
    most ``min_unmarked_ns`` that contain no frame are left out as noise.
    """
    c = Corpus(spark, data_dir)
    s = build_slices(c.trace_events)[0]
    j = s.filter(F.col("name").rlike(r"^J<.+>$") & (F.col("dur") >= 0)).select(
        "trace_id", "pid", F.col("slice_seq").alias("journey_seq"), F.regexp_extract("name", r"^J<(.+)>$", 1)
        .alias("journey"), F.col("ts").alias("j_ts"), F.col("dur").alias("j_dur"),
        (F.col("ts") + F.col("dur")).alias("j_end"))
    f = frame_table(c).select("trace_id", "pid", F.col("ts").alias("f_ts"), F.col("dur").alias("f_dur"), "is_janky")
    m = point_in_interval(f, j, ["trace_id", "pid"], point_ts="f_ts", span=("j_ts", "j_end"))
    per = m.groupBy("i.trace_id", "i.journey_seq").agg(
        F.count(F.lit(1)).alias("n_frames"), F.count(F.when(F.col("p.is_janky"), 1)).alias("n_missed"),
        F.max("p.f_dur").alias("max_frame_dur"))
    out = j.join(per, ["trace_id", "journey_seq"], "left")
    out = out.filter(F.col("n_frames").isNotNull() | (F.col("j_dur") > min_unmarked_ns))
    return out.select("trace_id", "journey_seq", "journey", "pid", F.col("j_ts").alias("ts"), F.col("j_dur").alias("dur"),
                      F.coalesce("n_frames", F.lit(0)).alias("n_frames"), F.coalesce("n_missed", F.lit(0)).alias("n_missed"),
                      F.when(F.col("n_frames") > 0, 100.0 * F.col("n_missed") / F.col("n_frames")).alias("missed_pct"),
                      "max_frame_dur")


def web_scroll_jank(spark: SparkSession, data_dir: str, vsync: int = VSYNC_NS) -> DataFrame:
    """Per scroll (``RV Scroll`` slice): frames, janky frames, missed vsyncs and janky share.

    A frame inside a scroll is janky when it is at least half a vsync longer than the frame
    before it in the same process; it missed ``ceil((dur - vsync) / vsync)`` vsyncs.
    """
    c = Corpus(spark, data_dir)
    s = build_slices(c.trace_events)[0]
    scrolls = s.filter((F.col("name") == "RV Scroll") & (F.col("dur") >= 0)).select(
        "trace_id", "pid", F.col("slice_seq").alias("scroll_seq"), F.col("ts").alias("s_ts"),
        F.col("dur").alias("s_dur"), (F.col("ts") + F.col("dur")).alias("s_end"))
    frames = frames_of(s)
    w = Window.partitionBy("trace_id", "pid").orderBy("ts", "slice_seq")
    frames = frames.withColumn("_prev", F.lag("dur").over(w)).select(
        "trace_id", "pid", F.col("ts").alias("f_ts"), F.col("dur").alias("f_dur"),
        ((F.col("_prev").isNotNull()) & (F.col("dur") >= F.col("_prev") + vsync // 2)).alias("janky"))
    m = point_in_interval(frames, scrolls, ["trace_id", "pid"], point_ts="f_ts", span=("s_ts", "s_end"))
    missed = F.when(F.col("p.janky"), F.greatest(F.ceil((F.col("p.f_dur") - vsync) / vsync), F.lit(0))).otherwise(0)
    per = m.groupBy("i.trace_id", "i.scroll_seq").agg(
        F.count(F.lit(1)).alias("n_frames"), F.count(F.when(F.col("p.janky"), 1)).alias("n_janky"),
        F.sum(missed).alias("missed_vsyncs"))
    out = scrolls.join(per, ["trace_id", "scroll_seq"], "left")
    return out.select("trace_id", "scroll_seq", "pid", F.col("s_ts").alias("ts"), F.col("s_dur").alias("dur"),
                      F.coalesce("n_frames", F.lit(0)).alias("n_frames"), F.coalesce("n_janky", F.lit(0)).alias("n_janky"),
                      F.coalesce("missed_vsyncs", F.lit(0)).cast("bigint").alias("missed_vsyncs"),
                      F.when(F.col("n_frames") > 0, 100.0 * F.col("n_janky") / F.col("n_frames")).alias("janky_pct"))


def forward_asof(points: DataFrame, targets: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """For each point (``keys, ts, seq``), the first target of the same keys at or after its
    ``ts`` (ties: the smallest target ``seq``). It is the backward as-of lookup on negated time,
    so it shares that operator's chunked mode for busy keys."""
    p = points.select(*keys, (-F.col("ts")).alias("ts"), F.col("seq").alias("_pseq"))
    t = targets.select(*keys, (-F.col("ts")).alias("ts"), (-F.col("seq")).alias("_neg_seq"), *payload)
    a = asof_backward(p.select(*keys, "ts", "_pseq"), t, keys, payload, ["_pseq"], tie=["_neg_seq"])
    return a.select(*keys, (-F.col("ts")).alias("ts"), F.col("_pseq").alias("seq"),
                    *[F.col(f"asof_{c}").alias(c) for c in payload])


def web_input_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each input event followed to the first frame of its process that starts at or after it,
    and to the first presented frame after that frame ends."""
    c = Corpus(spark, data_dir)
    ev = distinct_events(c.trace_events, ["trace_id", "pid"])
    inputs = ev.filter(F.col("ph").isin("i", "I") & (F.col("name") == "input_event")).select(
        "trace_id", "pid", "ts", "seq")
    frames = frames_of(build_slices(ev, deduplicated=True)[0]).select(
        "trace_id", "pid", "ts", F.col("slice_seq").alias("seq"), F.col("slice_seq").alias("frame_seq"),
        F.col("ts").alias("frame_ts"), (F.col("ts") + F.col("dur")).alias("frame_end"))
    presented = ev.filter(F.col("ph").isin("i", "I") & (F.col("name") == "frame_presented")).select(
        "trace_id", "pid", "ts", "seq", F.col("ts").alias("present_ts"))
    a = forward_asof(inputs, frames, ["trace_id", "pid"], ["frame_seq", "frame_ts", "frame_end"])
    fe = a.filter(F.col("frame_end").isNotNull()).select("trace_id", "pid", F.col("frame_end").alias("ts"), "seq")
    b = forward_asof(fe, presented, ["trace_id", "pid"], ["present_ts"])
    out = a.join(b.select("trace_id", "seq", "present_ts"), ["trace_id", "seq"], "left")
    return out.select("trace_id", F.col("seq").alias("input_seq"), "pid", "ts", "frame_seq", "frame_ts",
                      (F.col("frame_ts") - F.col("ts")).alias("input_to_frame"), "present_ts",
                      (F.col("present_ts") - F.col("ts")).alias("input_to_present"))


def web_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter records (phase C) treated as histogram samples: count, sum, mean, max and exact
    p50/p90 per trace and name."""
    ev = distinct_events(Corpus(spark, data_dir).trace_events, ["trace_id", "name"])
    s = ev.filter(F.col("ph") == "C").select(
        "trace_id", "name", F.expr("try_cast(get_json_object(args, '$.value') as double)").alias("value")
    ).filter(F.col("value").isNotNull())
    stats = s.groupBy("trace_id", "name").agg(F.count(F.lit(1)).alias("count"), F.sum("value").alias("sum"),
                                              F.avg("value").alias("mean"), F.max("value").alias("max"))
    pct = exact_percentiles(s, ["trace_id", "name"], "value", {"p50": 0.5, "p90": 0.9})
    return stats.join(pct, ["trace_id", "name"])


FRAME_KINDS = ["Choreographer#doFrame", "DrawFrame"]


def growth_causes(slices: DataFrame) -> DataFrame:
    """Frames that lasted longer than the one before on their thread, with the stage that grew most.

    A frame's stages are the slices directly below it, added up by name; the frame before is the last of
    the same kind. ``cause_growth`` can be negative, when the frame grew outside its stages.
    """
    kind = F.substring_index("name", " ", 1)
    frames = slices.filter((F.col("dur") >= 0) & kind.isin(FRAME_KINDS)).select(
        "trace_id", "slice_seq", kind.alias("kind"), "pid", "tid", "ts", "dur")
    before = Window.partitionBy("trace_id", "pid", "tid", "kind").orderBy("ts", "slice_seq")
    longer = frames.withColumn("prev_seq", F.lag("slice_seq").over(before)).withColumn(
        "extra_dur", F.col("dur") - F.lag("dur").over(before)).filter(F.col("extra_dur") > 0)
    stages = materialize(slices.filter(F.col("parent_seq").isNotNull()).join(
        frames.select("trace_id", F.col("slice_seq").alias("parent_seq")), ["trace_id", "parent_seq"]).groupBy(
        "trace_id", F.col("parent_seq").alias("slice_seq"), "name").agg(F.sum("dur").alias("time")))
    mine = longer.select("trace_id", "slice_seq", "prev_seq").join(stages, ["trace_id", "slice_seq"])
    both = null_safe_join(mine, stages.toDF("trace_id", "prev_seq", "name", "earlier"), ["trace_id", "prev_seq", "name"], "left")
    growth = F.col("time") - F.coalesce("earlier", F.lit(0))
    most = F.min(F.struct((-growth).alias("less"), F.col("name").isNull().alias("unnamed"), "name"))
    causes = both.groupBy("trace_id", "slice_seq").agg(most.alias("most"))
    return longer.join(causes, ["trace_id", "slice_seq"]).select(
        "trace_id", "slice_seq", "prev_seq", "kind", "pid", "tid", "ts", "dur", "extra_dur", F.col("most.name").alias("cause"),
        (-F.col("most.less")).alias("cause_growth"))


def frame_jank_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why a frame took longer than the one before it: the stage of its work that grew most."""
    return growth_causes(materialize(build_slices(Corpus(spark, data_dir).trace_events)[0]))


# Main-thread work that holds up a journey: whole names, parts of names, and beginnings.
BLOCKING_NAMES = ["measure", "layout", "configChanged", "animation", "input", "traversal", "postAndWait",
                  "Contending for pthread mutex", "NotificationStackScrollLayout#onMeasure"]
BLOCKING_PARTS = ["binder transaction"]
BLOCKING_STARTS = ["monitor contention with", "SuspendThreadByThreadId", "LoadApkAssetsFd", "inflate", "Lock contention on",
                   "android.os.Handler: kotlinx.coroutines", "relayoutWindow", "ImageDecoder#decode", "ExpNotRow#", "GC: Wait For",
                   "Recomposer:", "Compose:"]


def blocking_calls(slices: DataFrame) -> DataFrame:
    """Blocking calls on the main thread during each journey of the process, clipped to the journey:
    their number and total, least and most time, nested calls included."""
    name, end = F.col("name"), F.col("ts") + F.col("dur")
    closed = slices.filter(F.col("dur") > 0)
    journeys = closed.filter(name.startswith("J<") & name.endswith(">")).select(
        "trace_id", "pid", F.col("slice_seq").alias("journey_seq"), name.alias("journey"), F.col("ts").alias("j_ts"), end.alias("j_end"))
    blocks = name.isin(BLOCKING_NAMES)
    for test, texts in ((name.contains, BLOCKING_PARTS), (name.startswith, BLOCKING_STARTS)):
        for text in texts:
            blocks = blocks | test(text)
    calls = closed.filter((F.col("tid") == F.col("pid")) & blocks).select("trace_id", "pid", "ts", end.alias("end"), normalize_name("name").alias("call"))
    time = F.col("ov_end") - F.col("ov_ts")
    return interval_join(journeys, calls, ["trace_id", "pid"], left_span=("j_ts", "j_end")).groupBy(
        "trace_id", "journey_seq", "journey", "pid", "call").agg(
        F.count(F.lit(1)).alias("n"), F.sum(time).alias("total_dur"), F.min(time).alias("min_dur"), F.max(time).alias("max_dur"))


def journey_blocking_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which blocking calls held up the main thread during each user journey, and for how long."""
    return blocking_calls(materialize(build_slices(Corpus(spark, data_dir).trace_events)[0]))
