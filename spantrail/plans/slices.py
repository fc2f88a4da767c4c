"""Thread slices from JSON trace events.

``build_slices`` turns B/E/X records into the slice table: one row per opened slice with its
duration, depth and parent on its ``(trace_id, pid, tid)`` track. Re-delivered copies of a
record (equal ``trace_id, seq``) count once. Ends pop the innermost open slice; an end with
nothing open is dropped and counted; a slice never closed keeps ``dur = -1``.

Ordering within a track is ``(ts, seq)``. A complete (X) record is a begin at ``ts`` and an end at
``ts + dur``; that end is placed before every other record at the same time, so a slice that
ends exactly when the next one starts does not swallow it. A zero-length X ends right after it
begins, and one without a duration stays open until some end closes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spantrail.operators.intervals import chunk_ns_for, spread_by_keys
from spantrail.operators.stacks import match_stack, match_stack_chunked
from spantrail.sources.corpus import Corpus

TRACK = ["trace_id", "pid", "tid"]

SLICE_COLUMNS = ["trace_id", "slice_seq", "ts", "dur", "pid", "tid", "cat", "name", "args", "depth", "parent_seq"]


def distinct_events(events: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Drop re-delivered copies of trace events, partitioned by ``keys`` for the next step.

    Copies share ``(trace_id, seq)`` and therefore every other column, so de-duplicating on
    ``keys + seq`` after partitioning by ``keys`` needs just the one shuffle that the per-track
    work needs anyway.
    """
    keys = keys or TRACK
    return spread_by_keys(events, keys).dropDuplicates([*keys, "seq"])


def slice_tokens(events: DataFrame) -> DataFrame:
    """Begin and end tokens of B, E and X records, ordered by ``(_t, _o1, _o2, _o3)``."""
    ev = events.filter(F.col("ph").isin("B", "E", "X"))
    x_dur = F.greatest(F.col("dur"), F.lit(0))
    begin = F.struct(F.col("ts").alias("_t"), F.lit(1).alias("_o1"), F.col("seq").alias("_o2"),
                     F.lit(0).alias("_o3"), F.lit(1).alias("delta"))
    end_e = F.struct(F.col("ts").alias("_t"), F.lit(1).alias("_o1"), F.col("seq").alias("_o2"),
                     F.lit(0).alias("_o3"), F.lit(-1).alias("delta"))
    x_end = F.when(x_dur > 0, F.struct((F.col("ts") + x_dur).alias("_t"), F.lit(0).alias("_o1"),
                                       F.col("seq").alias("_o2"), F.lit(0).alias("_o3"),
                                       F.lit(-1).alias("delta"))) \
        .otherwise(F.struct(F.col("ts").alias("_t"), F.lit(1).alias("_o1"), F.col("seq").alias("_o2"),
                            F.lit(1).alias("_o3"), F.lit(-1).alias("delta")))
    toks = F.when((F.col("ph") == "B") | ((F.col("ph") == "X") & F.col("dur").isNull()), F.array(begin)) \
        .when(F.col("ph") == "E", F.array(end_e)) \
        .otherwise(F.array(begin, x_end))
    payload = ["ts", "cat", "name", "args"]
    return (ev.select(*TRACK, F.col("seq").alias("item"), F.col("ph"), *payload, F.explode(toks).alias("_k"))
            .select(*TRACK, "item", "ph", *payload, "_k._t", "_k._o1", "_k._o2", "_k._o3", "_k.delta"))


def track_chunk_ns(events: DataFrame) -> int | None:
    """Chunk length for pairing, or None for one pass per track: set by
    ``spantrail.slices.chunkSeconds``, else chosen from the size of the input files
    (:func:`spantrail.operators.intervals.chunk_ns_for`)."""
    return chunk_ns_for(events, "spantrail.slices.chunkSeconds")


def build_slices(events: DataFrame, deduplicated: bool = False,
                 chunk_ns: int | None | str = "auto") -> tuple[DataFrame, DataFrame]:
    """Return ``(slices, dropped_ends)`` from raw trace events.

    ``slices`` has :data:`SLICE_COLUMNS`; ``dropped_ends`` has one row per E record that found no
    open slice (``trace_id, pid, tid, seq, ts``). With ``chunk_ns`` each track is processed in
    time chunks of that length (same result), so a very busy thread is not a single task;
    ``"auto"`` decides with :func:`track_chunk_ns`.
    """
    if chunk_ns == "auto":
        chunk_ns = track_chunk_ns(events)
    order = ["_t", "_o1", "_o2", "_o3"]
    carry = ["ts", "cat", "name", "args"]
    if chunk_ns:
        toks = slice_tokens(events.filter(F.col("ph").isin("B", "E", "X")))
        items, dropped = match_stack_chunked(toks, TRACK, order, item="item", close_cols=["_t"], carry_cols=carry,
                                             chunk_ns=chunk_ns)
    else:
        ev = events if deduplicated else distinct_events(events)
        toks = slice_tokens(ev.filter(F.col("ph").isin("B", "E", "X")))
        items, dropped = match_stack(toks, TRACK, order, item="item", close_cols=["_t"], carry_cols=carry)
    slices = (items
              .select("trace_id", F.col("item").alias("slice_seq"), "ts",
                      F.coalesce(F.col("close__t") - F.col("ts"), F.lit(-1)).cast("bigint").alias("dur"),
                      "pid", "tid", "cat", "name", "args", "depth",
                      F.col("parent_item").alias("parent_seq")))
    dropped_ends = (dropped.filter(F.col("ph") == "E")
                    .select(*TRACK, F.col("item").alias("seq"), F.col("_t").alias("ts")))
    return slices, dropped_ends


def slices_of(corpus: Corpus) -> DataFrame:
    return build_slices(corpus.trace_events)[0]


def unmatched_end_counts(dropped_ends: DataFrame) -> DataFrame:
    """Side table: number of end records per trace that closed nothing."""
    return dropped_ends.groupBy("trace_id").agg(F.count(F.lit(1)).alias("n_unmatched_ends"))


def write_slices(slices: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store the slice table partitioned by trace and sorted by track and time within files."""
    (slices.repartition("trace_id")
     .sortWithinPartitions("trace_id", "pid", "tid", "ts", "slice_seq")
     .write.mode(mode).partitionBy("trace_id").parquet(path))


def json_events_to_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slice table of every thread track in the corpus."""
    return slices_of(Corpus(spark, data_dir))
