"""Reports checked against laws, independent formulations and exact round trips."""

import os
import tempfile

from pyspark.sql import functions as F
from spantrail.plans.slice_reports import flat_slice_timeline, thread_slice_state_spans
from spantrail.plans.slices import build_slices, json_events_to_slices
from spantrail.sources.corpus import Corpus
from spantrail.sources.exports import read_json_events, slices_to_json_lines, write_json_lines


def test_state_spans_tile_each_slice(spark, tiny):
    spans = thread_slice_state_spans(spark, tiny)
    per = spans.groupBy("trace_id", "slice_seq").agg(F.sum("dur").alias("d"), F.min("dur").alias("m"))
    s = json_events_to_slices(spark, tiny).filter((F.col("depth") == 0) & (F.col("dur") > 0))
    j = s.join(per, ["trace_id", "slice_seq"], "left").collect()
    assert all(r["d"] == r["dur"] and r["m"] > 0 for r in j)


def test_flat_timeline_tiles_each_track(spark, tiny):
    rows = flat_slice_timeline(spark, tiny).orderBy("trace_id", "pid", "tid", "ts").collect()
    prev = None
    for r in rows:
        assert r["dur"] > 0
        key = (r["trace_id"], r["pid"], r["tid"])
        if prev and prev[0] == key:
            assert prev[1] == r["ts"]
        prev = (key, r["ts"] + r["dur"])


def test_json_export_round_trip(spark, tiny):
    events = Corpus(spark, tiny).trace_events
    slices = build_slices(events)[0].filter(F.col("tid").isNotNull())
    out = os.path.join(tempfile.mkdtemp(prefix="spantrail-json-"), "json")
    write_json_lines(slices_to_json_lines(slices), out)
    back = read_json_events(spark, out)
    # Exported complete and open slices rebuild the same slices.
    rebuilt = build_slices(back.withColumn("scope", F.lit(None).cast("string")).withColumn(
        "id", F.lit(None).cast("string")).withColumn("args", F.lit(None).cast("string")))[0]
    cols = ["trace_id", "ts", "dur", "pid", "tid", "name", "cat", "depth"]
    a = sorted(tuple(r) for r in slices.select(*cols).collect())
    b = sorted(tuple(r) for r in rebuilt.select(*cols).collect())
    assert a == b


def test_self_time_by_state_conserves_flattened_time(spark, tiny):
    from spantrail.plans.slice_reports import slice_self_time_by_state

    by_state = {r.trace_id: r.t for r in slice_self_time_by_state(spark, tiny).groupBy("trace_id").agg(
        F.sum("self_time").alias("t")).collect()}
    flat = {r.trace_id: r.t for r in flat_slice_timeline(spark, tiny).filter(F.col("slice_seq").isNotNull())
            .groupBy("trace_id").agg(F.sum("dur").alias("t")).collect()}
    assert by_state == flat


def test_flattening_by_time_chunk_equals_single_pass(spark, data_root):
    for folder in ("sf0.001", "odd"):
        d = os.path.join(data_root, folder)
        spark.conf.set("spantrail.flatten.chunkSeconds", "0")
        one = sorted((tuple(r) for r in flat_slice_timeline(spark, d).collect()), key=str)
        spark.conf.set("spantrail.flatten.chunkSeconds", "0.5")
        many = sorted((tuple(r) for r in flat_slice_timeline(spark, d).collect()), key=str)
        assert one == many
    spark.conf.unset("spantrail.flatten.chunkSeconds")


def test_overlap_check_by_time_chunk_equals_single_pass(spark, data_root):
    from spantrail.plans.slice_reports import slice_overlap_check

    for folder in ("sf0.001", "odd"):
        d = os.path.join(data_root, folder)
        spark.conf.set("spantrail.overlap.chunkSeconds", "0")
        one = sorted((tuple(r) for r in slice_overlap_check(spark, d).collect()), key=str)
        spark.conf.set("spantrail.overlap.chunkSeconds", "0.4")
        many = sorted((tuple(r) for r in slice_overlap_check(spark, d).collect()), key=str)
        assert one == many
    spark.conf.unset("spantrail.overlap.chunkSeconds")


def test_overlap_check_flags_overlaps_in_both_modes(spark):
    from spantrail.plans.slice_reports import overlap_check

    # Made-up top-level slices: track 1 overlaps, track 2 only touches, track 3 follows an open slice.
    rows = [(1, 1, 1, 1, 0, 10, 0), (1, 2, 1, 1, 5, 10, 0), (1, 3, 1, 2, 0, 10, 0), (1, 4, 1, 2, 10, 5, 0),
            (1, 5, 1, 3, 0, -1, 0), (1, 6, 1, 3, 2_000_000_000, 1, 0)]
    slices = spark.createDataFrame(rows, "trace_id long, slice_seq long, pid long, tid long, ts long, dur long, depth int")
    for mode in ("0", "0.5"):
        spark.conf.set("spantrail.overlap.chunkSeconds", mode)
        got = {r.tid: (r.has_overlaps, r.n_slices) for r in overlap_check(slices).collect()}
        assert got == {1: (True, 2), 2: (False, 2), 3: (True, 2)}
    spark.conf.unset("spantrail.overlap.chunkSeconds")


def test_forward_asof_picks_first_target_at_or_after(spark):
    from spantrail.plans.frames import forward_asof

    points = spark.createDataFrame([(1, 10, 1), (1, 20, 2), (1, 35, 3), (2, 5, 4)], "k long, ts long, seq long")
    # Made-up targets; two share ts 20, where the smaller seq wins.
    targets = spark.createDataFrame([(1, 20, 8, "b"), (1, 20, 7, "a"), (1, 30, 9, "c"), (2, 1, 10, "d")],
                                    "k long, ts long, seq long, v string")
    for mode in ("0", "0.000000005"):
        spark.conf.set("spantrail.asof.chunkSeconds", mode)
        got = {r.seq: r.v for r in forward_asof(points, targets, ["k"], ["v"]).collect()}
        assert got == {1: "a", 2: "a", 3: None, 4: None}
    spark.conf.unset("spantrail.asof.chunkSeconds")


def test_top_longest_by_time_chunk_equals_single_pass(spark, data_root):
    from spantrail.plans.slice_reports import top_longest_slices

    for folder in ("sf0.001", "odd"):
        d = os.path.join(data_root, folder)
        spark.conf.set("spantrail.topk.chunkSeconds", "0")
        one = sorted((tuple(r) for r in top_longest_slices(spark, d).collect()), key=str)
        spark.conf.set("spantrail.topk.chunkSeconds", "0.3")
        many = sorted((tuple(r) for r in top_longest_slices(spark, d).collect()), key=str)
        assert one == many
    spark.conf.unset("spantrail.topk.chunkSeconds")
