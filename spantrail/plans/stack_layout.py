"""Display lanes for the slice stacks of all threads of a process, drawn as one."""

from __future__ import annotations

from bisect import insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spantrail.operators.intervals import chunked_running_sum, null_safe_join
from spantrail.plans.slices import TRACK, slices_of
from spantrail.session import materialize
from spantrail.sources.corpus import Corpus

NEVER = 2 ** 63 - 1
PROCESS = ["trace_id", "pid"]


def first_free_lanes(held: list[tuple[int, int, int]], height: int) -> int:
    """Lowest lane from which ``height`` adjacent ones are free. ``held``: (first lane, lane after the last, end), in order."""
    lane = 0
    for first, after, _ in held:
        if first - lane >= height:
            break
        lane = after
    return lane


def _lay_out(batches):
    """Stacks come process by process, run by run and in order of time; only those still open are remembered."""
    current, held = None, []
    for batch in batches:
        lanes = []
        for trace, pid, run, ts, end, height in zip(*(batch[c].tolist() for c in ("trace_id", "pid", "run", "ts", "end", "height"))):
            if (trace, pid, run) != current:
                current, held = (trace, pid, run), []
            held = [h for h in held if h[2] > ts]
            lane = first_free_lanes(held, height)
            if end > ts:
                insort(held, (lane, lane + height, end))
            lanes.append(lane)
        yield pd.DataFrame({"trace_id": batch["trace_id"], "root_seq": batch["root_seq"], "lane": pd.array(lanes, dtype="int32")})


def stack_layout(slices: DataFrame) -> DataFrame:
    """``trace_id, slice_seq, pid, layout_depth``: first lane of the slice's stack plus its depth.

    A stack is a top-level slice with all below it; each takes as many adjacent lanes as it is deep.
    All lanes are free when a stack starts after every earlier one has ended, so such runs of
    stacks are laid out apart from each other.
    """
    top = F.when(F.col("depth") == 0, 1).otherwise(0)
    numbered = materialize(chunked_running_sum(
        slices.select(*TRACK, "slice_seq", "ts", "dur", "depth", top.alias("top")), TRACK, "ts", "top", "stack", order=["slice_seq"]))
    root = lambda c: F.max(F.when(F.col("depth") == 0, c))
    end = F.when(F.col("dur") >= 0, F.col("ts") + F.col("dur")).otherwise(NEVER)
    stacks = materialize(numbered.groupBy(*TRACK, "stack").agg(
        root(F.col("slice_seq")).alias("root_seq"), root(F.col("ts")).alias("ts"), root(end).alias("end"), (F.max("depth") + 1).alias("height")))
    earlier = Window.partitionBy(*PROCESS).orderBy("ts", "root_seq")
    free = F.col("ts") >= F.coalesce(F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.col("ts"))
    runs = stacks.withColumn("free", free.cast("int")).withColumn("run", F.sum("free").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    order = [*PROCESS, "run", "ts", "root_seq"]
    lanes = (runs.select(*order, "end", "height").repartition(*PROCESS, "run").sortWithinPartitions(*order)
             .mapInPandas(_lay_out, "trace_id long, root_seq long, lane int"))
    placed = stacks.join(lanes, ["trace_id", "root_seq"]).select(*TRACK, "stack", "lane")
    return null_safe_join(numbered, placed, [*TRACK, "stack"]).select(
        "trace_id", "slice_seq", "pid", (F.col("lane") + F.col("depth")).cast("int").alias("layout_depth"))


def thread_slice_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display lanes for whole slice stacks of a process's threads, drawn as one track."""
    return stack_layout(slices_of(Corpus(spark, data_dir)))
