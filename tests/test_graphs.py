"""Heap-graph dominators and reachability on a literal graph, checked against node removal."""

import pandas as pd
import pytest

from spantrail.plans.heap import analyse_graph, class_stats, class_tree, dominator_stats

OBJ_COLS = ("object_id long, trace_id long, pid long, dump_ts long, class_name string, heap_type string, "
            "self_size long, native_size long, root_type string")
REF_COLS = "owner_id long, owned_id long, field_name string, field_type string"

EDGES = "RA RB RC AD BA BD BE CF CG DL EH FI GI GJ HE HK IK JI KI KR LH".split()


def _graph(spark):
    names = sorted({c for e in EDGES for c in e})
    ids = {n: i + 1 for i, n in enumerate(names)}
    objects = spark.createDataFrame(
        [(ids[n], 1, 1, 0, f"C{n}", "app", 10, 1, "ROOT" if n == "R" else None) for n in names]
        + [(100, 1, 1, 0, "Garbage", "app", 5, 0, None)], OBJ_COLS)
    refs = spark.createDataFrame([(ids[e[0]], ids[e[1]], "f", "t") for e in EDGES]
                                 + [(100, ids["A"], "f", "t"), (ids["A"], None, "f", "t"),
                                    (ids["B"], ids["C"], "java.lang.ref.Reference.referent", "t")], REF_COLS)
    return ids, objects, refs


def _dominators_by_removal(ids):
    succ = {}
    for e in EDGES:
        succ.setdefault(ids[e[0]], []).append(ids[e[1]])
    root = ids["R"]

    def reach(skip):
        seen, todo = {root}, [root]
        while todo:
            u = todo.pop()
            for v in succ.get(u, []):
                if v != skip and v not in seen:
                    seen.add(v)
                    todo.append(v)
        return seen

    everything = reach(None)
    doms = {v: {d for d in everything if d != v and (d == root or v not in reach(d))} for v in everything}
    idom = {}
    for v, ds in doms.items():
        if v == root:
            idom[v] = None
            continue
        # The immediate dominator is the dominator dominated by all the others.
        idom[v] = next(d for d in ds if all(o == d or o in doms[d] for o in ds))
    return idom


def test_dominator_tree_fixture(spark):
    ids, objects, refs = _graph(spark)
    g = analyse_graph(objects, refs).toPandas().set_index("object_id")
    name = {v: k for k, v in ids.items()}
    idom = {name[i]: (None if pd.isna(r.idom_id) else name[int(r.idom_id)]) for i, r in g.iterrows() if i in name}
    expect = {n: "R" for n in ids if n != "R"}
    expect.update({"R": None, "F": "C", "G": "C", "J": "G", "L": "D"})
    assert idom == expect
    brute = _dominators_by_removal(ids)
    assert {name[k]: (name[v] if v else None) for k, v in brute.items()} == expect
    assert not g.loc[100, "reachable"]


def test_retained_sizes_sum_subtrees(spark):
    ids, objects, refs = _graph(spark)
    graph = analyse_graph(objects, refs)
    stats = dominator_stats(objects, graph).toPandas().set_index("object_id")
    assert stats.loc[ids["R"], "dominated_count"] == len(ids)
    assert stats.loc[ids["C"], "dominated_count"] == 4  # C, F, G, J
    assert stats.loc[ids["C"], "retained_size"] == 40
    assert stats.loc[ids["J"], "dom_depth"] == 3  # G, C and R dominate J
    assert stats.loc[ids["R"], "dom_depth"] == 0


def test_bfs_levels_and_smallest_parent(spark):
    ids, objects, refs = _graph(spark)
    g = analyse_graph(objects, refs).toPandas().set_index("object_id")
    assert g.loc[ids["R"], "level"] == 0
    assert g.loc[ids["D"], "level"] == 2
    # D is reached from A and B at level 1; the smaller id wins.
    assert g.loc[ids["D"], "parent_id"] == min(ids["A"], ids["B"])


def test_deep_chain_keeps_one_row_per_object(spark):
    """A linked list of 300 objects: its pairs of dominator and dominated object would be 44,850 rows."""
    n = 300
    objects = spark.range(1, n + 1).selectExpr(
        "id object_id", "1L trace_id", "1L pid", "0L dump_ts", "if(id <= 2, 'List', 'Node') class_name", "'app' heap_type",
        "id self_size", "1L native_size", "if(id = 1, 'ROOT', null) root_type")
    refs = spark.range(1, n).selectExpr("id owner_id", "id + 1 owned_id", "'next' field_name", "'t' field_type")
    written = []
    checkpoint = type(objects).checkpoint

    def counted(df, *args, **kwargs):
        out = checkpoint(df, *args, **kwargs)
        written.append(out.count())
        return out

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(objects), "checkpoint", counted)
        graph = analyse_graph(objects, refs)
        stats = {r.object_id: (r.dominated_count, r.retained_size, r.retained_native, r.dom_depth)
                 for r in dominator_stats(objects, graph).collect()}
        classes = {r.class_name: (r["count"], r.reachable_count, r.dominated_count, r.dominated_size)
                   for r in class_stats(objects, graph).collect()}
        paths = {tuple(r.class_path): (r.n_objects, r.self_size, r.depth) for r in class_tree(objects, graph).collect()}
    total = n * (n + 1) // 2
    assert stats == {i: (n - i + 1, total - i * (i - 1) // 2, n - i + 1, i - 1) for i in range(1, n + 1)}
    assert classes == {"List": (2, 2, n, total), "Node": (n - 2, n - 2, n - 2, total - 3)}
    assert paths == {("List",): (2, 3, 0), ("List", "Node"): (n - 2, total - 3, 1)}
    assert max(written) <= n
