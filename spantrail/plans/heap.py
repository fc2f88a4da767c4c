"""Java heap dump analyses: graph validation, reachability, dominators and class statistics.

A dump is ``(trace_id, pid, dump_ts)``. Edge preparation (which references are valid, which
cross dumps, which are weak) is done with Spark joins over the whole corpus. Breadth-first
levels and immediate dominators are sequential graph algorithms, so they run once per dump in
a cogrouped pandas function over that dump's objects and edges: a dump is one process's heap,
so its size is bounded by the memory of the device that produced it, not by the corpus.
That pass also numbers the dominator tree in preorder, where the objects that one object dominates
follow it without a gap. Retained sizes are therefore differences of running sums in Spark, and
their cost does not depend on how deep the tree is.

Files of heap objects are far smaller than their rows in memory, so Spark would take the table for
small enough to broadcast. Joins with all objects are merge joins for that reason.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spantrail.operators.intervals import chunked_running_sum, null_safe_join
from spantrail.session import materialize
from spantrail.sources.corpus import Corpus

DUMP = ["trace_id", "pid", "dump_ts"]
# Field holding the referent of weak, soft and phantom references; it does not keep objects alive.
WEAK_REFERENT_FIELD = "java.lang.ref.Reference.referent"
# Objects of one dump whose sizes one task sums up.
OBJECTS_PER_CHUNK = 1_000_000


def validate_graph(objects: DataFrame, refs: DataFrame) -> DataFrame:
    """Per dump: object, root and size totals and counts of null, dangling and cross-dump
    references. References whose owner is no object form one extra row with null dump keys."""
    obj = objects.select("object_id", *DUMP)
    per_obj = objects.groupBy(*DUMP).agg(
        F.count(F.lit(1)).alias("n_objects"), F.count("root_type").alias("n_roots"),
        F.sum("self_size").alias("total_self_size"), F.sum("native_size").alias("total_native_size"))
    owner = obj.select(F.col("object_id").alias("owner_id"), *[F.col(k).alias(f"o_{k}") for k in DUMP])
    owned = obj.select(F.col("object_id").alias("owned_id"), *[F.col(k).alias(f"t_{k}") for k in DUMP])
    r = refs.join(owner, "owner_id", "left").join(owned, "owned_id", "left")
    same = (F.col("o_trace_id") == F.col("t_trace_id")) & (F.col("o_pid") == F.col("t_pid")) \
        & (F.col("o_dump_ts") == F.col("t_dump_ts"))
    per_ref = r.groupBy(*[F.col(f"o_{k}").alias(k) for k in DUMP]).agg(
        F.count(F.lit(1)).alias("n_refs"), F.count(F.when(F.col("owned_id").isNull(), 1)).alias("n_null_refs"),
        F.count(F.when(F.col("owned_id").isNotNull() & F.col("t_trace_id").isNull(), 1)).alias("n_dangling"),
        F.count(F.when(F.col("t_trace_id").isNotNull() & ~same, 1)).alias("n_cross_dump"))
    out = per_obj.join(per_ref, [per_obj[k].eqNullSafe(per_ref[k]) for k in DUMP], "full")
    zero = F.lit(0).cast("bigint")
    return out.select(*[F.coalesce(per_obj[k], per_ref[k]).alias(k) for k in DUMP],
                      *[F.coalesce(c, zero).cast("bigint").alias(c) for c in
                        ("n_objects", "n_roots", "total_self_size", "total_native_size", "n_refs", "n_null_refs",
                         "n_dangling", "n_cross_dump")])


def heap_graph_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dangling, empty and cross-dump references per heap dump."""
    c = Corpus(spark, data_dir)
    return validate_graph(c.heap_objects, c.heap_refs)


def strong_edges(objects: DataFrame, refs: DataFrame) -> DataFrame:
    """Distinct ``DUMP, owner_id, owned_id`` references within one dump, weak referents excluded."""
    obj = objects.select("object_id", *DUMP)
    r = refs.filter(F.col("owned_id").isNotNull() & (F.col("field_name") != WEAK_REFERENT_FIELD)) \
        .select("owner_id", "owned_id")
    owner = obj.select(F.col("object_id").alias("owner_id"), *[F.col(k).alias(f"o_{k}") for k in DUMP])
    owned = obj.select(F.col("object_id").alias("owned_id"), *[F.col(k).alias(f"t_{k}") for k in DUMP])
    e = r.join(owner.hint("merge"), "owner_id").join(owned.hint("merge"), "owned_id")
    e = e.select("owner_id", "owned_id", *[F.col(f"o_{k}").alias(k) for k in DUMP],
                 *[F.col(f"t_{k}") for k in DUMP])
    same = (F.col("trace_id") == F.col("t_trace_id")) & (F.col("pid") == F.col("t_pid")) \
        & (F.col("dump_ts") == F.col("t_dump_ts"))
    return e.filter(same).select(*DUMP, "owner_id", "owned_id").distinct()


GRAPH_SCHEMA = ("object_id long, trace_id long, reachable boolean, level int, parent_id long, idom_id long, "
                "dom_order long, dominated_count long, dom_depth int")


def _analyse_dump(objs: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    """BFS levels with smallest-id parents, and the dominator tree below a virtual root.

    Dominators use the iterative intersection algorithm of Cooper, Harvey and Kennedy over a
    reverse post-order of the reachable graph.
    """
    ids = objs["object_id"].tolist()
    index = {o: i for i, o in enumerate(ids)}
    n = len(ids)
    succ: list[list[int]] = [[] for _ in range(n)]
    pred: list[list[int]] = [[] for _ in range(n + 1)]
    for a, b in zip(edges["owner_id"].tolist(), edges["owned_id"].tolist()):
        ia, ib = index.get(a), index.get(b)
        if ia is not None and ib is not None:
            succ[ia].append(ib)
            pred[ib].append(ia)
    roots = [index[o] for o, r in zip(ids, objs["is_root"].tolist()) if r]
    # Breadth-first levels; the parent is the smallest id on the previous level.
    level = [-1] * n
    parent: list[int | None] = [None] * n
    frontier = sorted(set(roots))
    for r in frontier:
        level[r] = 0
    depth = 0
    while frontier:
        depth += 1
        found: dict[int, int] = {}
        for u in frontier:
            for v in succ[u]:
                if level[v] == -1:
                    best = found.get(v)
                    if best is None or ids[u] < ids[best]:
                        found[v] = u
        for v, u in found.items():
            level[v] = depth
            parent[v] = u
        frontier = list(found)
    # Dominators. Node n is the virtual root with an edge to every root.
    for r in set(roots):
        pred[r].append(n)
    order: list[int] = []
    seen = [False] * (n + 1)
    stack = [(n, iter(sorted(set(roots))))]
    seen[n] = True
    while stack:
        node, it = stack[-1]
        nxt = next(it, None)
        if nxt is None:
            order.append(node)
            stack.pop()
        elif not seen[nxt]:
            seen[nxt] = True
            stack.append((nxt, iter(succ[nxt])))
    rpo = list(reversed(order))
    pos = {v: i for i, v in enumerate(rpo)}
    idom: list[int | None] = [None] * (n + 1)
    idom[n] = n

    def intersect(a: int, b: int) -> int:
        while a != b:
            while pos[a] > pos[b]:
                a = idom[a]
            while pos[b] > pos[a]:
                b = idom[b]
        return a

    changed = True
    while changed:
        changed = False
        for v in rpo[1:]:
            new = None
            for p in pred[v]:
                if p in pos and idom[p] is not None:
                    new = p if new is None else intersect(p, new)
            if new is not None and idom[v] != new:
                idom[v] = new
                changed = True
    # Preorder of the dominator tree. A dominator comes before all it dominates in ``rpo``.
    count = [1] * (n + 1)
    for v in reversed(rpo[1:]):
        count[idom[v]] += count[v]
    dom_order: list[int | None] = [None] * n
    dom_depth: list[int | None] = [None] * n + [-1]
    free = [0] * (n + 1)
    for v in rpo[1:]:
        d = idom[v]
        dom_order[v], dom_depth[v] = free[d], dom_depth[d] + 1
        free[d] += count[v]
        free[v] = dom_order[v] + 1
    out_idom = [None if (idom[i] is None or idom[i] == n) else ids[idom[i]] for i in range(n)]
    return pd.DataFrame({
        "object_id": ids,
        "trace_id": objs["trace_id"].tolist(),
        "reachable": [lv >= 0 for lv in level],
        "level": pd.array([lv if lv >= 0 else None for lv in level], dtype="Int32"),
        "parent_id": pd.array([ids[p] if p is not None else None for p in parent], dtype="Int64"),
        "idom_id": pd.array(out_idom, dtype="Int64"),
        "dom_order": pd.array(dom_order, dtype="Int64"),
        "dominated_count": pd.array([c if o is not None else None for c, o in zip(count, dom_order)], dtype="Int64"),
        "dom_depth": pd.array(dom_depth[:n], dtype="Int32"),
    })


def analyse_graph(objects: DataFrame, refs: DataFrame) -> DataFrame:
    """Per object: ``reachable``, BFS ``level`` and ``parent_id``; its immediate dominator ``idom_id``, preorder
    position ``dom_order`` and ``dom_depth`` in the dominator tree, and ``dominated_count`` with itself."""
    objs = objects.select(*DUMP, "object_id", F.col("root_type").isNotNull().alias("is_root"))
    edges = strong_edges(objects, refs)
    return (objs.groupBy(*DUMP).cogroup(edges.groupBy(*DUMP))
            .applyInPandas(_analyse_dump, GRAPH_SCHEMA))


def heap_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breadth-first reachability of heap objects from GC roots, with level and parent."""
    c = Corpus(spark, data_dir)
    return analyse_graph(c.heap_objects, c.heap_refs).select("object_id", "trace_id", "reachable", "level",
                                                              "parent_id")


def retained_objects(objects: DataFrame, graph: DataFrame) -> DataFrame:
    """Reachable objects with their dump, class, place in the dominator tree and retained sizes."""
    place = graph.filter(F.col("reachable")).select("object_id", "idom_id", "dom_order", "dominated_count", "dom_depth")
    sizes = objects.select("object_id", *DUMP, "class_name", "self_size", "native_size")
    o = chunked_running_sum(place.join(sizes.hint("merge"), "object_id"), DUMP, "dom_order", ["self_size", "native_size"],
                            ["_self", "_native"], chunk_ns=OBJECTS_PER_CHUNK)
    # What an object dominates ends ``dominated_count - 1`` places after it.
    ends = o.select(*DUMP, F.col("dom_order").alias("_last"), F.col("_self").alias("_self_end"), F.col("_native").alias("_native_end"))
    o = null_safe_join(o.withColumn("_last", F.col("dom_order") + F.col("dominated_count") - 1), ends.hint("merge"), [*DUMP, "_last"])
    return o.select("object_id", *DUMP, "class_name", "self_size", "idom_id", "dom_order", "dominated_count", "dom_depth",
                    (F.col("_self_end") - F.col("_self") + F.col("self_size")).alias("retained_size"),
                    (F.col("_native_end") - F.col("_native") + F.col("native_size")).alias("retained_native"))


def dominator_stats(objects: DataFrame, graph: DataFrame) -> DataFrame:
    """Dominated count, retained sizes and dominator depth of every reachable object."""
    return retained_objects(objects, graph).select("object_id", "trace_id", "idom_id", "dominated_count", "retained_size",
                                                   "retained_native", "dom_depth")


def heap_dominator_retained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Immediate dominator, retained size and dominated count of every reachable heap object."""
    c = Corpus(spark, data_dir)
    return dominator_stats(c.heap_objects, analyse_graph(c.heap_objects, c.heap_refs))


def class_stats(objects: DataFrame, graph: DataFrame) -> DataFrame:
    """Per dump and class: all, reachable and dominated (retained) object counts and bytes."""
    row = [*DUMP, "class_name"]
    totals = objects.groupBy(*row).agg(F.count(F.lit(1)).alias("count"), F.sum("self_size").alias("self_size"))
    # Instances nested under another instance of their class are covered by the outer one.
    before = Window.partitionBy(*row).orderBy("dom_order").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max(F.col("dom_order") + F.col("dominated_count")).over(before), F.lit(0))
    o = retained_objects(objects, graph).withColumn("_outer", covered <= F.col("dom_order"))
    reach = o.groupBy(*row).agg(
        F.count(F.lit(1)).alias("reachable_count"), F.sum("self_size").alias("reachable_size"),
        F.sum(F.when(F.col("_outer"), F.col("dominated_count"))).alias("dominated_count"),
        F.sum(F.when(F.col("_outer"), F.col("retained_size"))).alias("dominated_size"))
    return null_safe_join(totals, reach, row, "left").select(
        *row, "count", "self_size", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in reach.columns[len(row):]])


def heap_class_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per heap dump and class: total, reachable and retained object counts and bytes."""
    c = Corpus(spark, data_dir)
    return class_stats(c.heap_objects, analyse_graph(c.heap_objects, c.heap_refs))


# Ordered traversals ------------------------------------------------------------------------

def ordered_edges(objects: DataFrame, refs: DataFrame) -> DataFrame:
    """Strong edges of each dump with ``edge_order``: references are followed in the order of
    their field name, then target id, which is stable across runs."""
    obj = objects.select("object_id", *DUMP)
    r = refs.filter(F.col("owned_id").isNotNull() & (F.col("field_name") != WEAK_REFERENT_FIELD)) \
        .groupBy("owner_id", "owned_id").agg(F.min("field_name").alias("field_name"))
    owner = obj.select(F.col("object_id").alias("owner_id"), *[F.col(k).alias(f"o_{k}") for k in DUMP])
    owned = obj.select(F.col("object_id").alias("owned_id"), *[F.col(k).alias(f"t_{k}") for k in DUMP])
    e = r.join(owner.hint("merge"), "owner_id").join(owned.hint("merge"), "owned_id")
    same = reduce(lambda a, b: a & b, [F.col(f"o_{k}") == F.col(f"t_{k}") for k in DUMP])
    return e.filter(same).select(*[F.col(f"o_{k}").alias(k) for k in DUMP], "owner_id", "owned_id", "field_name")


TRAVERSAL_SCHEMA = "object_id long, trace_id long, preorder long, dfs_parent long, level int, path_bytes long"


def _traverse_dump(objs: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    """Depth-first preorder from the roots (by id) following edges in order, and the heaviest
    root-to-object byte total along breadth-first levels."""
    ids = objs["object_id"].tolist()
    size = dict(zip(ids, objs["self_size"].tolist()))
    edges = edges.sort_values(["owner_id", "field_name", "owned_id"])
    succ: dict[int, list[int]] = {}
    for a, b in zip(edges["owner_id"].tolist(), edges["owned_id"].tolist()):
        succ.setdefault(a, []).append(b)
    roots = sorted(o for o, r in zip(ids, objs["is_root"].tolist()) if r)
    order: dict[int, int] = {}
    parent: dict[int, int | None] = {}
    for r in roots:
        if r in order:
            continue
        order[r] = len(order)
        parent[r] = None
        stack = [(r, iter(succ.get(r, [])))]
        while stack:
            node, it = stack[-1]
            nxt = next(it, None)
            if nxt is None:
                stack.pop()
            elif nxt not in order:
                order[nxt] = len(order)
                parent[nxt] = node
                stack.append((nxt, iter(succ.get(nxt, []))))
    level = {r: 0 for r in roots}
    value = {r: size[r] for r in roots}
    frontier = roots
    depth = 0
    while frontier:
        depth += 1
        nxt_vals: dict[int, int] = {}
        for u in frontier:
            for v in succ.get(u, []):
                if v not in level or level[v] == depth:
                    cand = value[u] + size[v]
                    if cand > nxt_vals.get(v, -1):
                        nxt_vals[v] = cand
        for v, val in nxt_vals.items():
            level[v] = depth
            value[v] = val
        frontier = list(nxt_vals)
    return pd.DataFrame({
        "object_id": ids, "trace_id": objs["trace_id"].tolist(),
        "preorder": pd.array([order.get(o) for o in ids], dtype="Int64"),
        "dfs_parent": pd.array([parent.get(o) for o in ids], dtype="Int64"),
        "level": pd.array([level.get(o) for o in ids], dtype="Int32"),
        "path_bytes": pd.array([value.get(o) for o in ids], dtype="Int64")})


def traverse(objects: DataFrame, refs: DataFrame) -> DataFrame:
    objs = objects.select(*DUMP, "object_id", "self_size", F.col("root_type").isNotNull().alias("is_root"))
    return (objs.groupBy(*DUMP).cogroup(ordered_edges(objects, refs).groupBy(*DUMP))
            .applyInPandas(_traverse_dump, TRAVERSAL_SCHEMA))


def heap_dfs_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-first reachability from GC roots: preorder position and the parent that first
    reached each object, following references in field order."""
    c = Corpus(spark, data_dir)
    return traverse(c.heap_objects, c.heap_refs).select("object_id", "trace_id", "preorder", "dfs_parent")


def heap_path_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes propagated along references level by level from the roots: each object's value is
    its own size plus the largest value among its predecessors on the previous level."""
    c = Corpus(spark, data_dir)
    return traverse(c.heap_objects, c.heap_refs).filter(F.col("level").isNotNull()).select(
        "object_id", "trace_id", "level", "path_bytes")


BOUNDED_SCHEMA = "trace_id long, root_id long, object_id long, parent_id long, cumulative_bytes long"


def _bounded_dump(budget: int):
    def run(objs: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
        size = dict(zip(objs["object_id"].tolist(), objs["self_size"].tolist()))
        trace = int(objs["trace_id"].iloc[0]) if len(objs) else None
        edges = edges.sort_values(["owner_id", "field_name", "owned_id"])
        succ: dict[int, list[int]] = {}
        for a, b in zip(edges["owner_id"].tolist(), edges["owned_id"].tolist()):
            succ.setdefault(a, []).append(b)
        rows = []
        for r in sorted(o for o, f in zip(objs["object_id"].tolist(), objs["is_root"].tolist()) if f):
            # Depth-first in edge order; the object that crosses the budget is kept, then the search stops.
            seen = {r}
            total = size[r]
            rows.append((trace, r, r, None, total))
            stack = [(r, iter(succ.get(r, [])))]
            while stack and total < budget:
                node, it = stack[-1]
                nxt = next(it, None)
                if nxt is None:
                    stack.pop()
                elif nxt not in seen:
                    seen.add(nxt)
                    total += size.get(nxt, 0)
                    rows.append((trace, r, nxt, node, total))
                    stack.append((nxt, iter(succ.get(nxt, []))))
        return pd.DataFrame(rows, columns=["trace_id", "root_id", "object_id", "parent_id", "cumulative_bytes"])
    return run


def heap_graph_bounded_search(spark: SparkSession, data_dir: str, budget: int = 65_536) -> DataFrame:
    """From each GC root, the objects a depth-first search in field order reaches before their
    summed size reaches ``budget`` bytes (the object that crosses it included)."""
    c = Corpus(spark, data_dir)
    objs = c.heap_objects.select(*DUMP, "object_id", "self_size", F.col("root_type").isNotNull().alias("is_root"))
    return (objs.groupBy(*DUMP).cogroup(ordered_edges(c.heap_objects, c.heap_refs).groupBy(*DUMP))
            .applyInPandas(_bounded_dump(budget), BOUNDED_SCHEMA))


def class_paths(objects: DataFrame) -> DataFrame:
    """``object_id`` and ``class_path``, the classes down its dominator chain with repeats collapsed.

    Each round puts the path of the object at the top of a path before it, which doubles the length
    of chain that the paths cover. There is one row per object in every round.
    """
    paths = materialize(objects.select("object_id", F.col("idom_id").alias("above"), F.array("class_name").alias("class_path")))
    while not (rest := paths.filter(F.col("above").isNotNull())).isEmpty():
        top = paths.select(F.col("object_id").alias("above"), F.col("above").alias("_next"), F.col("class_path").alias("_head"))
        again = F.element_at("_head", -1) == F.element_at("class_path", 1)
        tail = F.when(again, F.slice("class_path", F.lit(2), F.size("class_path"))).otherwise(F.col("class_path"))
        longer = rest.join(top.hint("merge"), "above").select("object_id", F.col("_next").alias("above"), F.concat("_head", tail).alias("class_path"))
        paths = materialize(paths.filter(F.col("above").isNull()).unionByName(longer))
    return paths.select("object_id", "class_path")


def class_tree(objects: DataFrame, graph: DataFrame) -> DataFrame:
    """Dominator tree merged by class path: each reachable object's path of classes from the
    root down its dominator chain, with consecutive repeats of one class collapsed."""
    o = materialize(retained_objects(objects, graph))
    return (o.join(class_paths(o).hint("merge"), "object_id").groupBy(*DUMP, "class_path").agg(
        F.count(F.lit(1)).alias("n_objects"), F.sum("self_size").alias("self_size"),
        F.sum("retained_size").alias("retained_size"))
        .withColumn("depth", (F.size("class_path") - 1).cast("int")))


def heap_class_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dominator tree of each heap dump merged by class path, runs of one class collapsed."""
    c = Corpus(spark, data_dir)
    return class_tree(c.heap_objects, analyse_graph(c.heap_objects, c.heap_refs))


def class_references(objects: DataFrame, refs: DataFrame, reachable: DataFrame) -> DataFrame:
    """References between classes per field, from reachable owners; equal references count once.

    ``reachable`` holds the ``object_id`` of reachable objects. Owners and owned objects are counted
    apart, each once in its row, so no set of objects is gathered in one place.
    """
    edges = refs.filter(F.col("owned_id").isNotNull() & (F.col("field_name") != WEAK_REFERENT_FIELD)) \
        .select("owner_id", "field_name", "owned_id").distinct()
    owner = objects.join(reachable, "object_id", "left_semi").select(
        F.col("object_id").alias("owner_id"), *DUMP, F.col("class_name").alias("owner_class"))
    owned = objects.select(F.col("object_id").alias("owned_id"), *DUMP, F.col("class_name").alias("owned_class"), "self_size", "native_size")
    row = [*DUMP, "owner_class", "field_name", "owned_class"]
    edges = materialize(edges.join(owner, "owner_id").join(owned, ["owned_id", *DUMP]))
    held = (edges.groupBy(*row, "owned_id").agg(F.count(F.lit(1)).alias("n"), F.first("self_size").alias("size"), F.first("native_size").alias("native"))
            .groupBy(*row).agg(F.sum("n").alias("n_refs"), F.count(F.lit(1)).alias("n_owned"),
                               F.sum("size").alias("owned_size"), F.sum("native").alias("owned_native")))
    holders = edges.groupBy(*row, "owner_id").agg(F.lit(1).alias("one")).groupBy(*row).agg(F.count("one").alias("n_owners"))
    return held.join(holders, row).select(*row, "n_refs", "n_owners", "n_owned", "owned_size", "owned_native")


def heap_class_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which classes keep objects of which other classes in memory, and through which fields."""
    c = Corpus(spark, data_dir)
    graph = analyse_graph(c.heap_objects, c.heap_refs)
    return class_references(c.heap_objects, c.heap_refs, graph.filter(F.col("reachable")).select("object_id"))
