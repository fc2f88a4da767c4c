"""Near-duplicate embeddings: navigable small-world graphs, one for each shard of the vectors.

A shard's graph links every vector with its nearest ones and, through sparser upper layers, with far
ones, so that a search walks towards a query by keeping a beam of the best vectors seen so far.
Every vector is looked up in every shard. A beam that is full of links is widened until it is not,
and before any search all beams are widened until an audit finds practically all of a sample of
disturbed members again. Cosines are then verified in double precision and linked vectors united.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spantrail.llm.components import connected_components, merge_labels
from spantrail.llm.tables import read_table
from spantrail.session import materialize

LEAST_COSINE = 0.9
SHARDS = 12
SHARD_ROWS = 250_000       # more vectors than fill the shards at this size get more shards
NEIGHBOURS = 24
LAYER_RATIO = 16
FIRST_NODES = 64
BUILD_BEAM = 32
BEAM = 16
EXPAND = 4
BATCH = 512
AUDIT_ROWS = 256
AUDIT_RECALL = 0.99


def _dots(x: np.ndarray, ids: np.ndarray, q: np.ndarray) -> np.ndarray:
    return np.matmul(x[ids], q[:, :, None])[:, :, 0]


class SmallWorld:
    """Graph over unit vectors. Layer ``l`` holds the first ``n / LAYER_RATIO ** l`` rows of a random order."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        self.order = np.random.default_rng(seed).permutation(len(vectors))
        self.exact = vectors[self.order]
        self.x = np.vstack([self.exact, np.zeros((1, vectors.shape[1]))]).astype(np.float32)  # the last row is nobody
        self.beam = BEAM
        self.layers: list[np.ndarray] = []      # sparsest first
        sizes = [len(vectors)]
        while sizes[-1] > FIRST_NODES * 2:
            sizes.append(max(FIRST_NODES, sizes[-1] // LAYER_RATIO))
        for size in reversed(sizes):
            self.layers.append(self._build(size))
        self._audit(seed)

    def _build(self, size: int) -> np.ndarray:
        nobody = len(self.exact)
        links = np.full((size + 1, NEIGHBOURS), nobody)
        done = 0
        while done < size:
            new = np.arange(done, min(size, done + (FIRST_NODES if not done else min(done, BATCH))))
            q = self.x[new]
            among = q @ q.T
            np.fill_diagonal(among, -2)
            near = np.argsort(-among, axis=1)[:, :BUILD_BEAM // 2]
            ids, sims = new[near], np.take_along_axis(among, near, 1)
            if done:
                found, fs = self._search(q, links[:done], self._enter(q, len(self.layers), done), BUILD_BEAM)
                ids, sims = np.hstack([found, ids]), np.hstack([fs, sims])
            links[new] = self._choose(new, ids, sims)
            self._link_back(links, new)
            done = new[-1] + 1
        return links[:size]

    def _choose(self, nodes: np.ndarray, ids: np.ndarray, sims: np.ndarray) -> np.ndarray:
        """Neighbours for each node: first those not nearer to one already chosen than to the node,
        which keeps ways out of a dense group, then the nearest of the others."""
        nobody = len(self.exact)
        ids = np.where(ids == nodes[:, None], nobody, ids)
        order = np.argsort(np.where(ids == nobody, 2, -sims), axis=1)[:, :2 * NEIGHBOURS]
        ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
        x = self.x[ids]
        between = x @ x.transpose(0, 2, 1)
        kept = np.zeros(ids.shape, bool)
        for k in range(ids.shape[1]):
            blocked = (kept[:, :k] & (between[:, k, :k] > sims[:, k, None])).any(1)
            kept[:, k] = (ids[:, k] != nobody) & ~blocked & (kept.sum(1) < NEIGHBOURS // 2)
        rank = np.argsort(np.where(ids == nobody, 2, ~kept), axis=1, kind="stable")[:, :NEIGHBOURS]
        out = np.full((len(ids), NEIGHBOURS), nobody)
        out[:, :rank.shape[1]] = np.take_along_axis(ids, rank, 1)
        return out

    def _link_back(self, links: np.ndarray, new: np.ndarray) -> None:
        nobody = len(self.exact)
        to, back = links[new].ravel(), np.repeat(new, NEIGHBOURS)
        to, back = to[to != nobody], back[to != nobody]
        order = np.argsort(to, kind="stable")
        to, back = to[order], back[order]
        nodes, first, counts = np.unique(to, return_index=True, return_counts=True)
        extra = np.full((len(nodes), min(int(counts.max(initial=0)), 2 * NEIGHBOURS)), nobody)
        place = np.arange(len(to)) - np.repeat(first, counts)
        fits = place < extra.shape[1]
        extra[np.repeat(np.arange(len(nodes)), counts)[fits], place[fits]] = back[fits]
        known = (extra[:, :, None] == links[nodes][:, None, :]).any(2)
        ids = np.hstack([links[nodes], np.where(known, nobody, extra)])
        links[nodes] = self._choose(nodes, ids, _dots(self.x, ids, self.x[nodes]))

    def _enter(self, q: np.ndarray, layers: int, size: int) -> np.ndarray:
        """Best nodes to start from, found in the layers above."""
        first = min(FIRST_NODES, size)
        at = np.argsort(-(q @ self.x[:first].T), axis=1)[:, :EXPAND]
        for links in self.layers[:layers]:
            if len(links) > first and len(links) <= size:
                at = self._search(q, links, at, 2 * EXPAND)[0][:, :EXPAND]
        return at

    def _search(self, q: np.ndarray, links: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` best nodes on the way from ``start`` to each query, and their cosines."""
        nobody = len(self.exact)
        rows = np.arange(len(q))[:, None]
        seen = np.zeros((len(q), nobody + 1), bool)
        seen[:, nobody] = True
        beam = max(beam, start.shape[1])
        ids, sims = np.full((len(q), beam), nobody), np.full((len(q), beam), -2, np.float32)
        ids[:, :start.shape[1]] = start
        sims[:, :start.shape[1]] = np.where(start == nobody, -2, _dots(self.x, start, q))
        seen[rows, start] = True
        open_ = ids != nobody
        active = np.flatnonzero(open_.any(1))
        while len(active):
            pick = np.argsort(np.where(open_[active], -sims[active], 3), axis=1)[:, :EXPAND]
            at = active[:, None]
            nodes = np.where(open_[at, pick], ids[at, pick], nobody)
            open_[at, pick] = False
            near = np.where(nodes[:, :, None] == nobody, nobody, links[np.minimum(nodes, len(links) - 1)]).reshape(len(active), -1)
            near.sort(axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = nobody
            near[seen[at, near]] = nobody
            seen[at, near] = True
            found = np.where(near == nobody, -2, _dots(self.x, near, q[active])).astype(np.float32)
            all_ids, all_sims = np.hstack([ids[active], near]), np.hstack([sims[active], found])
            fresh = np.hstack([open_[active], near != nobody])
            best = np.argpartition(-all_sims, beam - 1, axis=1)[:, :beam]
            ids[active], sims[active] = np.take_along_axis(all_ids, best, 1), np.take_along_axis(all_sims, best, 1)
            open_[active] = np.take_along_axis(fresh, best, 1) & (ids[active] != nobody)
            active = active[open_[active].any(1)]
        order = np.argsort(-sims, axis=1)
        return np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)

    def _audit(self, seed: int) -> None:
        """Widen the beam until disturbed members, as far off as a link may be, are found again."""
        rng = np.random.default_rng(seed)
        picked = rng.integers(0, len(self.exact), AUDIT_ROWS)
        noise = rng.normal(size=(AUDIT_ROWS, self.exact.shape[1]))
        noise -= (noise * self.exact[picked]).sum(1, keepdims=True) * self.exact[picked]
        noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
        probes = LEAST_COSINE * self.exact[picked] + np.sqrt(1 - LEAST_COSINE ** 2) * noise
        q = probes.astype(np.float32)
        while self.beam < len(self.exact):
            ids, sims = self._search(q, self.layers[-1], self._enter(q, len(self.layers) - 1, len(self.exact)), self.beam)
            # Members nearer to the probe than the one it was made from may fill the beam.
            hit = (ids == picked[:, None]).any(1) | (sims[:, -1] >= LEAST_COSINE - 1e-3)
            if hit.mean() >= AUDIT_RECALL:
                return
            self.beam *= 2

    def links(self, vectors: np.ndarray, least: float = LEAST_COSINE):
        """Yield ``(query, member)`` index arrays of all pairs found with at least that cosine."""
        batch = max(1, min(BATCH, (1 << 26) // (len(self.exact) + 1)))
        for at in range(0, len(vectors), batch):
            rows, beam = np.arange(at, min(len(vectors), at + batch)), self.beam
            while len(rows):
                q = vectors[rows].astype(np.float32)
                ids, sims = self._search(q, self.layers[-1], self._enter(q, len(self.layers) - 1, len(self.exact)), beam)
                full = (sims[:, -1] >= least - 1e-3) & (beam < len(self.exact))
                i, k = np.nonzero((sims >= least - 1e-3) & ~full[:, None])
                member = ids[i, k]
                true = (vectors[rows[i]] * self.exact[member]).sum(1) >= least
                yield rows[i[true]], self.order[member[true]]
                rows, beam = rows[full], beam * 4


def _look_up(least: float):
    """Rows come sorted by shard, its members before the queries from other shards."""
    def unit(rows: pd.DataFrame) -> np.ndarray:
        v = np.stack(rows["v"].to_numpy()).astype(np.float64)
        v /= np.abs(v).max(1, keepdims=True)
        return v / np.linalg.norm(v, axis=1, keepdims=True)

    def answer(rows: pd.DataFrame, graph: SmallWorld, members: pd.DataFrame, label: np.ndarray | None):
        """Number of vectors linked with each row, and a member of each group it is linked with."""
        found = list(graph.links(unit(rows), least))
        i, j = (np.concatenate([f[k] for f in found]) for k in (0, 1))
        if label is None:
            other = i != j
            i, j = i[other], j[other]
            label = merge_labels(np.arange(len(members)), i, j)
        ids, weight = members["id"].to_numpy(), members["copies"].to_numpy()
        n = np.bincount(i, weight[j], len(rows)).astype("int64")
        pairs = np.unique(np.stack([i, label[j]]), axis=1)
        mine = rows["id"].to_numpy()
        return label, pd.concat([
            pd.DataFrame({"id": mine, "other": mine, "links": n})[n > 0],
            pd.DataFrame({"id": mine[pairs[0]], "other": ids[pairs[1]], "links": 0})])

    def run(batches):
        shard, waiting, graph, members, label = None, [], None, None, None
        for batch in batches:
            for key, rows in batch.groupby(["shard", "query"], sort=True):
                if key[0] != shard:
                    if waiting:
                        members = pd.concat(waiting, ignore_index=True)
                        yield answer(members, SmallWorld(unit(members)), members, None)[1]
                    shard, waiting, graph = key[0], [], None
                if not key[1]:
                    waiting.append(rows)
                    continue
                if graph is None:
                    if not waiting:
                        continue
                    members, waiting = pd.concat(waiting, ignore_index=True), []
                    graph = SmallWorld(unit(members))
                    label, own = answer(members, graph, members, None)
                    yield own
                yield answer(rows, graph, members, label)[1]
        if waiting:
            members = pd.concat(waiting, ignore_index=True)
            yield answer(members, SmallWorld(unit(members)), members, None)[1]
    return run


def link_vectors(vectors: DataFrame, least: float = LEAST_COSINE, shards: int = SHARDS) -> DataFrame:
    """Link ``vectors`` (``vec_id``, ``embedding``) whose cosine is at least ``least``.

    Returns for every row ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest ``vec_id`` reachable) and ``kept``. Vectors that are null, zero or hold null or
    non-finite numbers link with nothing, nor do vectors of different lengths. Equal vectors are
    searched for once.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & \
        F.exists("embedding", lambda x: x != 0)
    rows = materialize(vectors.select("vec_id", F.when(fine, F.col("embedding")).alias("v")))
    classes = materialize(rows.where("v is not null").groupBy("v").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    n = max(shards, -(-classes.count() // SHARD_ROWS))
    home = F.pmod(F.xxhash64("id"), F.lit(n))
    asked = classes.withColumn("home", home).withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).select(
        "id", "copies", "v", (F.size("v") * n + F.col("at")).alias("shard"), (F.col("at") != F.col("home")).cast("int").alias("query"))
    found = materialize(asked.repartitionByRange(n, "shard").sortWithinPartitions("shard", "query")
                        .mapInPandas(_look_up(least), "id long, other long, links long"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (classes.join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select(F.col("v").alias("of"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return rows.join(named, F.col("v") == F.col("of"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn("kept", F.expr("vec_id <=> component_id"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings, whatever their labels."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
