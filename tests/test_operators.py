"""Small literal cases with known answers for the interval, counter, window and tree operators."""

from pyspark.sql import functions as F
from pyspark.sql import Window

from spantrail.functions.text import glob, normalize_name
from spantrail.operators import intervals
from spantrail.operators.intervals import interval_join, merge_intervals, overlap_count, sweep_segments
from spantrail.operators.trees import ancestor_closure
from spantrail.plans.counters import leading_intervals
from spantrail.plans.slice_reports import nearest_ancestor_where, span_left_join


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_counter_leading_intervals_collapse_repeats(spark):
    counters = spark.createDataFrame(
        [(1, "c", None, None, 0, 10.0), (1, "c", None, None, 10, 10.0), (1, "c", None, None, 20, 30.0)],
        "trace_id long, name string, cpu int, pid long, ts long, value double")
    bounds = spark.createDataFrame([(1, 0, 20000)], "trace_id long, start_ts long, end_ts long")
    out = leading_intervals(counters, bounds)
    assert rows(out, "ts", "dur", "value", "next_value", "delta_value") == [
        (0, 20, 10.0, 30.0, None), (20, 19980, 30.0, None, 20.0)]


def test_span_left_join_keeps_uncovered_parts(spark):
    left = spark.createDataFrame([(5, 1, 100, 200)], "k long, id long, ts long, end long")
    right = spark.createDataFrame([(5, 125, 175, "a"), (5, 190, 210, "b")], "k long, ts long, end long, v string")
    out = span_left_join(left, right, ["k"], "id", "v")
    assert rows(out, "ts", "end", "v") == [(100, 125, None), (125, 175, "a"), (175, 190, None), (190, 200, "b")]


def test_outer_sweep_with_one_side_only_parts(spark):
    a = spark.createDataFrame([(3, 600, 700, 1)], "k long, ts long, end long, value long")
    b = spark.createDataFrame([(3, 50, 150, 2), (3, 550, 600, 3), (3, 600, 650, 4), (3, 900, 1400, 5)],
                              "k long, ts long, end long, value long")
    out = sweep_segments({"a": a, "b": b}, ["k"])
    assert rows(out, "ts", "end", "a", "b") == [
        (50, 150, None, 2), (550, 600, None, 3), (600, 650, 1, 4), (650, 700, 1, None), (900, 1400, None, 5)]


def test_overlap_count_emits_every_endpoint(spark):
    iv = spark.createDataFrame([(1, 10, 50), (1, 20, 30), (1, 25, 35), (1, 60, 70), (1, 70, 90), (1, 80, None)],
                               "k long, ts long, end long")
    out = overlap_count(iv, ["k"], chunk_ns=17)
    assert rows(out, "ts", "value") == [(10, 1), (20, 2), (25, 3), (30, 2), (35, 1), (50, 0), (60, 1), (70, 1),
                                        (80, 2), (90, 1)]


def test_interval_merge_with_epsilon(spark):
    iv = spark.createDataFrame([(1, a, a + d) for a, d in [(1, 4), (2, 4), (10, 3), (14, 2), (20, 3), (26, 2),
                                                           (30, 4), (31, 2)]], "k long, ts long, end long")
    out = merge_intervals(iv, ["k"], epsilon=1).withColumn("dur", F.col("end") - F.col("ts"))
    assert rows(out, "ts", "dur") == [(1, 5), (10, 6), (20, 3), (26, 2), (30, 4)]


def test_interval_join_matches_naive_join_for_any_bin_width(spark):
    left = spark.createDataFrame([(1, i, s, s + d) for i, (s, d) in enumerate(
        [(0, 100), (5, 3), (50, 500), (99, 1), (700, 0), (120, 40)])], "k long, lid long, ts long, end long")
    right = spark.createDataFrame([(1, j, s, s + d) for j, (s, d) in enumerate(
        [(10, 20), (95, 10), (100, 600), (130, 1), (700, 5)])], "k long, rid long, ts long, end long")
    lp, rp = left.toPandas(), right.toPandas()
    m = lp.merge(rp, on="k", suffixes=("_l", "_r"))
    m = m[(m.ts_l.combine(m.ts_r, max) < m.end_l.combine(m.end_r, min))]
    expect = sorted(zip(m.lid, m.rid))
    for width in (1, 7, 64, 1000):
        got = interval_join(left, right, ["k"], bin_ns=width)
        assert rows(got, "lid", "rid") == expect


def test_last_non_null_respects_frame(spark):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(["1", None, "3", "4", None, None, None])],
                               "i long, x string")
    w = Window.orderBy("i").rowsBetween(0, 2)
    out = df.select("i", F.last("x", ignorenulls=True).over(w).alias("f"))
    assert [r["f"] for r in out.orderBy("i").collect()] == ["3", "4", "4", "4", None, None, None]


def test_group_partition_reparents_to_same_group(spark):
    nodes = spark.createDataFrame([(1, 1, None, 1), (1, 2, 1, 1), (1, 3, 2, 2), (1, 4, 2, 2), (1, 5, 4, 1),
                                   (1, 6, 4, 3), (1, 7, 4, 2), (1, 8, 4, 1)],
                                  "t long, id long, parent_id long, cat long")
    cl = ancestor_closure(nodes, ["t"])
    near = nearest_ancestor_where(nodes.select("t", "id", "cat"), cl, ["t"], F.col("cat") == F.col("a_cat"))
    got = dict(rows(near, "id", "new_parent"))
    assert got == {2: 1, 5: 2, 7: 4, 8: 2}


def test_ancestor_closure_matches_parent_walk(spark):
    parent = {i: (i - 1) // 3 if i > 0 else None for i in range(200)}
    parent[150] = None
    nodes = spark.createDataFrame([(0, i, p) for i, p in parent.items()], "t long, id long, parent_id long")
    got = set(rows(ancestor_closure(nodes, ["t"]), "id", "ancestor", "distance"))
    expect = set()
    for i in parent:
        d, p = 1, parent[i]
        while p is not None:
            expect.add((i, p, d))
            d, p = d + 1, parent[p]
    assert got == expect


def test_ancestor_closure_rejects_cycles(spark):
    nodes = spark.createDataFrame([(0, 1, 2), (0, 2, 3), (0, 3, 1)], "t long, id long, parent_id long")
    try:
        ancestor_closure(nodes, ["t"], max_rounds=4)
    except RuntimeError:
        return
    raise AssertionError("a cycle must not produce a truncated closure")


def test_normalize_name_examples(spark):
    df = spark.createDataFrame([("0x1234",), ("0xabcd",), ("12a34",), ("1=22@333-444",), ("metadata20",), (None,)],
                               "s string")
    out = df.select(normalize_name("s", 3).alias("n3"), normalize_name("s", 2).alias("n2")).collect()
    assert [r["n3"] for r in out] == ["0x<num>", "0x<num>", "<num>", "1=22@<num>-<num>", "metadata20", None]
    assert out[4]["n2"] == "metadata<num>"


def test_glob_is_whole_string_and_case_sensitive(spark):
    df = spark.createDataFrame([("binder reply",), ("Binder x",), ("GC: young",), ("a.b",)], "s string")
    out = df.select(glob("s", "binder*").alias("a"), glob("s", "GC: ?oung").alias("b"),
                    glob("s", "a.b").alias("c"), glob("s", "a?b").alias("d")).collect()
    assert [tuple(r) for r in out] == [(True, False, False, False), (False, False, False, False),
                                       (False, True, False, False), (False, False, True, True)]



def test_sched_runs_by_time_chunk_equal_single_pass(spark, data_root):
    import os

    from spantrail.plans.sched import sched_runs
    from spantrail.sources.corpus import read_table

    for folder in ("sf0.001", "odd"):
        ev = read_table(spark, os.path.join(data_root, folder), "sched_events")
        spark.conf.set("spantrail.sched.chunkSeconds", "0")
        single = sorted(tuple(r) for r in sched_runs(ev).collect())
        spark.conf.set("spantrail.sched.chunkSeconds", "0.5")
        chunked = sorted(tuple(r) for r in sched_runs(ev).collect())
        spark.conf.unset("spantrail.sched.chunkSeconds")
        assert single == chunked


def test_counter_intervals_by_time_chunk_equal_single_pass(spark, data_root):
    import os

    from spantrail.plans.bounds import trace_bounds
    from spantrail.plans.counters import import_counters
    from spantrail.sources.corpus import Corpus

    for folder in ("sf0.001", "odd"):
        c = Corpus(spark, os.path.join(data_root, folder))
        counters = import_counters(c.counter_samples)[0]
        bounds = trace_bounds(c)
        spark.conf.set("spantrail.counters.chunkSeconds", "0")
        single = sorted((tuple(r) for r in leading_intervals(counters, bounds).collect()), key=str)
        spark.conf.set("spantrail.counters.chunkSeconds", "0.4")
        chunked = sorted((tuple(r) for r in leading_intervals(counters, bounds).collect()), key=str)
        spark.conf.unset("spantrail.counters.chunkSeconds")
        assert single == chunked


def test_sweep_by_time_chunk_equals_single_pass(spark, data_root):
    import os

    from spantrail.plans.counters import cpu_frequency_idle_states

    a = spark.createDataFrame([(3, 600, 700, 1), (3, 1390, 1500, 6)], "k long, ts long, end long, value long")
    b = spark.createDataFrame([(3, 50, 150, 2), (3, 550, 600, 3), (3, 600, 650, 4), (3, 900, 1400, 5)],
                              "k long, ts long, end long, value long")
    spark.conf.set("spantrail.sweep.chunkSeconds", "0.0000001")
    chunked = rows(sweep_segments({"a": a, "b": b}, ["k"]), "ts", "end", "a", "b")
    spark.conf.set("spantrail.sweep.chunkSeconds", "0")
    single = rows(sweep_segments({"a": a, "b": b}, ["k"]), "ts", "end", "a", "b")
    assert chunked == single
    for folder in ("sf0.001", "odd"):
        d = os.path.join(data_root, folder)
        spark.conf.set("spantrail.sweep.chunkSeconds", "0")
        one = sorted((tuple(r) for r in cpu_frequency_idle_states(spark, d).collect()), key=str)
        spark.conf.set("spantrail.sweep.chunkSeconds", "0.2")
        many = sorted((tuple(r) for r in cpu_frequency_idle_states(spark, d).collect()), key=str)
        assert one == many
    spark.conf.unset("spantrail.sweep.chunkSeconds")


def test_asof_slice_memory_by_time_chunk_equals_single_pass(spark, data_root):
    import os

    from spantrail.plans.slice_reports import slice_rss_asof

    for folder in ("sf0.001", "odd"):
        d = os.path.join(data_root, folder)
        spark.conf.set("spantrail.asof.chunkSeconds", "0")
        one = sorted((tuple(r) for r in slice_rss_asof(spark, d).collect()), key=str)
        spark.conf.set("spantrail.asof.chunkSeconds", "0.25")
        many = sorted((tuple(r) for r in slice_rss_asof(spark, d).collect()), key=str)
        assert one == many
    spark.conf.unset("spantrail.asof.chunkSeconds")


def test_merge_by_time_chunk_equals_single_pass(spark, data_root):
    import os

    from spantrail.plans.slice_reports import busy_interval_merge

    iv = spark.createDataFrame([(1, a, a + d) for a, d in [(1, 4), (2, 4), (10, 3), (14, 2), (20, 3), (26, 2),
                                                           (30, 4), (31, 2), (40, 30), (69, 1), (90, 1)]],
                               "k long, ts long, end long")
    spark.conf.set("spantrail.merge.chunkSeconds", "0.000000007")
    chunked = rows(merge_intervals(iv, ["k"], epsilon=1), "ts", "end", "n")
    spark.conf.set("spantrail.merge.chunkSeconds", "0")
    assert chunked == rows(merge_intervals(iv, ["k"], epsilon=1), "ts", "end", "n")
    for folder in ("sf0.001", "odd"):
        d = os.path.join(data_root, folder)
        spark.conf.set("spantrail.merge.chunkSeconds", "0")
        one = sorted((tuple(r) for r in busy_interval_merge(spark, d).collect()), key=str)
        spark.conf.set("spantrail.merge.chunkSeconds", "0.3")
        many = sorted((tuple(r) for r in busy_interval_merge(spark, d).collect()), key=str)
        assert one == many
    spark.conf.unset("spantrail.merge.chunkSeconds")


def test_partitions_for_windows_grow_with_the_input(spark, scratch_dir, monkeypatch):
    """Small shuffle partitions stay apart, as windows need far more memory than their compressed size."""
    path = f"{scratch_dir}/spread"
    spark.range(20_000).selectExpr("id % 500 k", "uuid() v").write.parquet(path)
    monkeypatch.setattr(intervals, "INPUT_BYTES_PER_TASK", 20_000)
    df = spark.read.parquet(path)
    spread = intervals.spread_by_keys(df, ["k"])
    assert spread.rdd.getNumPartitions() == -(-intervals.input_bytes(df) // 20_000) > 20
    assert spread.groupBy("k").count().filter("count = 40").count() == 500


def test_tasks_of_interval_joins_grow_with_the_input(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/joined-spans"
    spark.range(2000).selectExpr("id % 10 k", "id", "id * 1000000000 ts", "id * 1000000000 + 5 end").write.parquet(path)
    df = spark.read.parquet(path)
    monkeypatch.setattr(intervals, "INPUT_BYTES_PER_TASK", -(-intervals.input_bytes(df) // 10))
    other = df.select("k", F.col("id").alias("v"), "ts", "end")
    joined = interval_join(df, other, ["k"])
    assert joined.count() == 2000
    assert joined.rdd.getNumPartitions() == 20
    # Both sides read the same files, which count once after the join.
    pieces = span_left_join(df, other, ["k"], "id", "v")
    assert pieces.count() == 2000
    assert pieces.rdd.getNumPartitions() == 10
