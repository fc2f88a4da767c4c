"""Typed access to the raw trace corpus.

A corpus is a folder of Parquet tables, one per record kind, as the loaders receive them:

* ``traces``          the manifest, one row per recorded trace file
* ``trace_events``    JSON trace-event records (B/E/X/i/I/b/e/s/f/C/M phases)
* ``sched_events``    kernel scheduler and interrupt records
* ``counter_samples`` sampled counters (frequency, idle, memory, battery, rails ...)
* ``process_records`` process/thread snapshots, forks, renames and exits
* ``profile_samples`` CPU and native-heap stack samples
* ``symbols``         relative-pc ranges to function names, per mapping
* ``heap_objects``, ``heap_refs``  Java heap dumps as vertices and edges
* ``text_logs``       raw systrace, logcat and build-log text lines
* ``clock_snapshots`` readings of wall and monotonic clocks
* ``kernel_events``   system calls, changed memory counts and low-memory kills
* ``network_packets`` traffic records
* ``timing_marks``    marks set by web pages
* ``power_curves``, ``syscall_names``  fixed tables of CPU power and system call names

Tables are read with declared schemas so a corpus with a drifting file fails loudly instead of
silently re-typing a column, and so that the Parquet scan can prune columns and push filters.
All times are integer nanoseconds on each trace's own clock, so every key below includes
``trace_id``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "traces": "trace_id BIGINT, uri STRING, format STRING, device STRING, os_build STRING, "
              "recorded_at TIMESTAMP_NTZ, size_bytes BIGINT, tags ARRAY<STRING>",
    "trace_events": "trace_id BIGINT, seq BIGINT, ph STRING, ts BIGINT, dur BIGINT, pid BIGINT, tid BIGINT, "
                    "cat STRING, name STRING, scope STRING, id STRING, args STRING, arrived_at TIMESTAMP_NTZ",
    "sched_events": "trace_id BIGINT, ts BIGINT, cpu INT, event STRING, common_pid BIGINT, prev_comm STRING, "
                    "prev_pid BIGINT, prev_prio INT, prev_state STRING, next_comm STRING, next_pid BIGINT, "
                    "next_prio INT, target_pid BIGINT, target_cpu INT, in_irq BOOLEAN, irq INT, irq_name STRING",
    "counter_samples": "trace_id BIGINT, ts BIGINT, name STRING, cpu INT, pid BIGINT, value DOUBLE",
    "process_records": "trace_id BIGINT, ts BIGINT, kind STRING, pid BIGINT, tid BIGINT, ppid BIGINT, uid BIGINT, "
                       "process_name STRING, thread_name STRING",
    "profile_samples": "trace_id BIGINT, ts BIGINT, pid BIGINT, tid BIGINT, cpu INT, kind STRING, size BIGINT, "
                       "frames ARRAY<STRING>, mappings ARRAY<STRING>, rel_pcs ARRAY<BIGINT>",
    "symbols": "mapping STRING, build_id STRING, start_pc BIGINT, end_pc BIGINT, function_name STRING",
    "heap_objects": "object_id BIGINT, trace_id BIGINT, pid BIGINT, dump_ts BIGINT, class_name STRING, "
                    "heap_type STRING, self_size BIGINT, native_size BIGINT, root_type STRING",
    "heap_refs": "owner_id BIGINT, owned_id BIGINT, field_name STRING, field_type STRING",
    "text_logs": "trace_id BIGINT, source STRING, line_no BIGINT, line STRING",
    "clock_snapshots": "trace_id BIGINT, ts BIGINT, clock STRING, clock_value BIGINT",
    "kernel_events": "trace_id BIGINT, ts BIGINT, event STRING, pid BIGINT, number BIGINT, mm_id BIGINT, curr BOOLEAN, "
                     "member INT, size BIGINT, reason INT, oom_score_adj INT",
    "syscall_names": "number BIGINT, name STRING",
    "network_packets": "packet_id BIGINT, trace_id BIGINT, ts BIGINT, dur BIGINT, iface STRING, direction STRING, "
                       "uid BIGINT, packet_count BIGINT, packet_length BIGINT",
    "timing_marks": "trace_id BIGINT, ts BIGINT, pid BIGINT, name STRING",
    "power_curves": "device STRING, cluster STRING, freq_khz BIGINT, idle_state INT, power_mw DOUBLE",
}


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Path of table ``name`` in a corpus folder: ``<name>.parquet`` (a file or a folder of part
    files), or else every ``<name>*.parquet`` file, as chunked uploads are laid out."""
    single = os.path.join(data_dir, f"{name}.parquet")
    jpath = spark._jvm.org.apache.hadoop.fs.Path(single)
    if jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath):
        return single
    return os.path.join(data_dir, f"{name}*.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(spark, data_dir, name))


class Corpus:
    """Lazy handle on the tables of one corpus folder.

    ``Corpus(spark, path).trace_events`` returns a DataFrame; nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
