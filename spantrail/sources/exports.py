"""Sinks that render tables back to trace text formats, and the matching JSON reader.

* Trace-Event JSON: one JSON object per line, ``ts``/``dur`` in microseconds with exactly three
  decimals (nanosecond precision), written as one text folder per trace.
* systrace text: ftrace-style lines for context switches and slice begin/end markers.

Lines are built with native string and JSON expressions; files are written partitioned by
``trace_id`` and sorted by time within each trace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spantrail.plans.slices import build_slices
from spantrail.sources.corpus import Corpus


def _micros(ns: Column) -> Column:
    """Nanoseconds as a microsecond decimal text with exactly three fraction digits."""
    return (ns.cast("decimal(38,0)") / F.lit(1000)).cast("decimal(38,3)").cast("string")


def _json_field(name: str, value: Column) -> Column:
    """``"name":<json value>`` for a string column, JSON-escaped."""
    return F.regexp_replace(F.regexp_replace(F.to_json(F.struct(value.alias(name)), {"ignoreNullFields": "false"}),
                                             r"^\{", ""), r"\}$", "")


def slices_to_json_lines(slices: DataFrame) -> DataFrame:
    """One Trace-Event JSON line per slice: ``X`` with ``dur``, or ``B`` for a slice never closed."""
    open_ = F.col("dur") < 0
    parts = F.array(
        F.when(open_, F.lit('"ph":"B"')).otherwise(F.lit('"ph":"X"')),
        F.concat(F.lit('"pid":'), F.col("pid").cast("string")),
        F.concat(F.lit('"tid":'), F.coalesce(F.col("tid").cast("string"), F.lit("null"))),
        _json_field("name", F.col("name")),
        F.when(F.col("cat").isNotNull(), _json_field("cat", F.col("cat"))),
        F.concat(F.lit('"ts":'), _micros(F.col("ts"))),
        F.when(~open_, F.concat(F.lit('"dur":'), _micros(F.col("dur")))))
    line = F.concat(F.lit("{"), F.array_join(F.filter(parts, lambda p: p.isNotNull()), ","), F.lit("}"))
    return slices.select("trace_id", "ts", "slice_seq", line.alias("line"))


def json_events_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slices rendered back to Trace-Event JSON lines, per trace."""
    s = build_slices(Corpus(spark, data_dir).trace_events)[0]
    return slices_to_json_lines(s).select("trace_id", "line")


def write_json_lines(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write one text folder per trace, lines sorted by time."""
    (lines.repartition("trace_id").sortWithinPartitions("trace_id", "ts", "slice_seq")
     .select("trace_id", "line").write.mode(mode).partitionBy("trace_id").text(path))


JSON_EVENT_SCHEMA = "ph string, pid long, tid long, name string, cat string, ts decimal(38,3), dur decimal(38,3)"


def read_json_events(spark: SparkSession, path: str) -> DataFrame:
    """Read Trace-Event JSON lines written by :func:`write_json_lines` as trace events.

    ``trace_id`` comes from the partition folder; ``seq`` is the line's position in time order
    within its trace, and ``ts``/``dur`` are converted back to integer nanoseconds.
    """
    raw = spark.read.text(path)
    ev = raw.select("trace_id", F.from_json("value", JSON_EVENT_SCHEMA).alias("e")).select("trace_id", "e.*")
    ns = ev.select("trace_id", "ph", "pid", "tid", "name", "cat",
                   (F.col("ts") * 1000).cast("bigint").alias("ts"), (F.col("dur") * 1000).cast("bigint").alias("dur"))
    order = Window.partitionBy("trace_id").orderBy("ts", F.col("dur").desc_nulls_last(), "pid", "tid", "name")
    return ns.withColumn("seq", F.row_number().over(order).cast("bigint"))


def systrace_lines(sched_events: DataFrame, slices: DataFrame) -> DataFrame:
    """systrace text lines for context switches and slice begin/end markers, per trace.

    Switch lines carry the outgoing task; slice markers are ``tracing_mark_write: B|pid|name``
    at the start and ``E|pid`` at the end of each closed slice.
    """
    def stamp(ts: Column) -> Column:
        return F.format_string("%d.%06d", F.floor(ts / 1_000_000_000), F.floor(F.pmod(ts, 1_000_000_000) / 1000))

    sw = (sched_events.filter(F.col("event") == "sched_switch").dropDuplicates()
          .select("trace_id", "ts", F.format_string(
              "%16s-%-5d (-----) [%03d] d..3 %s: sched_switch: prev_comm=%s prev_pid=%d prev_prio=%d "
              "prev_state=%s ==> next_comm=%s next_pid=%d next_prio=%d",
              F.coalesce("prev_comm", F.lit("<unknown>")), "prev_pid", "cpu", stamp(F.col("ts")),
              F.coalesce("prev_comm", F.lit("")), "prev_pid", "prev_prio", F.coalesce("prev_state", F.lit("")),
              F.coalesce("next_comm", F.lit("")), "next_pid", "next_prio").alias("line")))
    task = F.concat(F.lit("task"), F.col("tid").cast("string"))
    begin = slices.select("trace_id", "ts", F.format_string(
        "%16s-%-5d (%5d) [000] ...1 %s: tracing_mark_write: B|%d|%s", task, "tid", "pid", stamp(F.col("ts")),
        "pid", F.coalesce("name", F.lit(""))).alias("line"))
    end = slices.filter(F.col("dur") >= 0).select(
        "trace_id", (F.col("ts") + F.col("dur")).alias("ts"), F.format_string(
            "%16s-%-5d (%5d) [000] ...1 %s: tracing_mark_write: E|%d", task, "tid", "pid",
            stamp(F.col("ts") + F.col("dur")), "pid").alias("line"))
    return sw.unionByName(begin).unionByName(end)


def systrace_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduler switches and slice markers rendered as systrace text lines, per trace."""
    c = Corpus(spark, data_dir)
    slices = build_slices(c.trace_events)[0].filter(F.col("tid").isNotNull())
    return systrace_lines(c.sched_events, slices).select("trace_id", "ts", "line")


def write_systrace(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One text folder per trace with a header line, then lines sorted by time."""
    (lines.repartition("trace_id").sortWithinPartitions("trace_id", "ts", "line").select("trace_id", "line")
     .write.mode(mode).partitionBy("trace_id").text(path))

