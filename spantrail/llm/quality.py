"""Quality classifier: a Gaussian kernel on document statistics, through random Fourier features.

Each text is described by a few statistics of its characters, words and lines. Cosines of random
projections of these approximate a Gaussian kernel, so ridge regression on them is a kernel method
whose fitting needs only sums over rows: every task sums its rows' normal equations, per fold, and
the driver adds the sums. The regression's strength and the isotonic curve that turns its output into a
probability come from folds that did not take part in the fit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spantrail.llm.tables import read_table
from spantrail.session import materialize

FEATURES = 128
FOLDS = 5
RIDGES = (1e-4, 1e-2, 1.0)
MAX_LABELLED = 200_000     # labelled rows used for fitting, drawn by a hash of their id
FIT_TASKS = 16
CURVE_STEPS = 500
STATISTICS = 16

# Kinds of character, by code point: 1 lower case, 2 upper case, 3 digits, 4 white space,
# 5 sentence marks, 6 other ASCII marks, 7 controls, 0 everything beyond ASCII.
KINDS = np.zeros(129, np.uint8)
for _code in range(128):
    _char = chr(_code)
    KINDS[_code] = (1 if _char.islower() else 2 if _char.isupper() else 3 if _char.isdigit() else
                    4 if _char.isspace() else 5 if _char in ".,;:?'\"()-" else 6 if _code > 32 and _code < 127 else 7)


def statistics(text: str) -> list[float]:
    """``STATISTICS`` numbers that describe a text of any length; all are finite."""
    if not text:
        return [0.0] * STATISTICS
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kinds = np.bincount(KINDS[np.minimum(codes, 128)], minlength=8) / len(codes)
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    stretches = [words[i:i + 1000] for i in range(0, len(words), 1000)]
    fresh = sum(len(set(s)) / len(s) for s in stretches) / max(1, len(stretches))
    return [*kinds.tolist(), np.log1p(len(codes)) / 10, np.log1p(len(codes) / n), len(set(words)) / n,
            np.log1p(n) / 10, len(set(lines)) / len(lines), np.log1p(n / len(lines)) / 10,
            text.count("http") / n, fresh]


def add_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``x``, the statistics of ``text``. A null text is empty."""
    def run(batches):
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "x": [statistics(t) for t in batch["text"]]})
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(run, "doc_id long, x array<double>")


@dataclass
class QualityModel:
    """Everything that scoring needs; a few thousand numbers."""
    mean: np.ndarray
    scale: np.ndarray
    project: np.ndarray
    shift: np.ndarray
    weights: np.ndarray
    at: np.ndarray
    curve: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        return np.hstack([np.sqrt(2 / FEATURES) * np.cos(z @ self.project + self.shift), np.ones((len(x), 1))])

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.features(x) @ self.weights, self.at, self.curve)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The rising curve nearest to ``values`` by weighted squares: neighbours out of order are pooled."""
    pools: list[list[float]] = []
    for v, w in zip(values, weights):
        pools.append([v, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v2, w2, n2 = pools.pop()
            v1, w1, n1 = pools.pop()
            pools.append([(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2])
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def _rows(batch: pd.DataFrame) -> np.ndarray:
    return np.stack(batch["x"].to_numpy()) if len(batch) else np.zeros((0, STATISTICS))


def fit_quality(labelled: DataFrame, seed: int = 0) -> QualityModel:
    """Fit on ``x``, ``y`` (0 or 1) and ``doc_id``. Without rows every score is 0.5."""
    n = labelled.count()
    part = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1, MAX_LABELLED / max(n, 1)))
    rows = materialize(labelled.where(part).select(
        "x", F.col("y").cast("double").alias("y"), F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.lit(FOLDS)).alias("fold"))
        .repartition(FIT_TASKS))
    rng = np.random.default_rng(seed)
    moments = rows.agg(*(f(F.col("x")[i]) for i in range(STATISTICS) for f in (F.avg, F.stddev_pop))).first()
    moments = np.array([m or 0.0 for m in moments], float).reshape(STATISTICS, 2)
    model = QualityModel(moments[:, 0], np.maximum(moments[:, 1], 1e-3),
                         rng.normal(size=(STATISTICS, FEATURES)) / np.sqrt(STATISTICS / 2), rng.uniform(0, 2 * np.pi, FEATURES),
                         np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))
    if not n:
        return model

    def sums(batches):
        size = FEATURES + 1
        gram, right = np.zeros((FOLDS, size, size)), np.zeros((FOLDS, size))
        for batch in batches:
            z, y, fold = model.features(_rows(batch)), batch["y"].to_numpy(), batch["fold"].to_numpy()
            for f in range(FOLDS):
                mine = z[fold == f]
                gram[f] += mine.T @ mine
                right[f] += mine.T @ y[fold == f]
        yield pd.DataFrame({"gram": [gram.tobytes()], "right": [right.tobytes()]})

    parts = rows.select("x", "y", "fold").mapInPandas(sums, "gram binary, right binary").collect()  # one row a task
    size = FEATURES + 1
    gram = sum(np.frombuffer(p["gram"]).reshape(FOLDS, size, size) for p in parts)
    right = sum(np.frombuffer(p["right"]).reshape(FOLDS, size) for p in parts)
    penalty = np.diag([1.0] * FEATURES + [0.0])
    total = max(1.0, gram.sum(0)[-1, -1])

    def solve(a: np.ndarray, b: np.ndarray, ridge: float) -> np.ndarray:
        return np.linalg.lstsq(a + (ridge * total / 1000 + 1e-9) * penalty, b, rcond=None)[0]

    held = np.array([[solve(gram.sum(0) - gram[f], right.sum(0) - right[f], ridge) for f in range(FOLDS)] for ridge in RIDGES])
    # Squared error of each fold's rows under the fit without them, but for a constant.
    error = [sum(w @ gram[f] @ w - 2 * w @ right[f] for f, w in enumerate(of)) for of in held]
    best = int(np.argmin(error))
    model.weights = solve(gram.sum(0), right.sum(0), RIDGES[best])

    def outside(batches):
        for batch in batches:
            raw = np.einsum("ij,ij->i", model.features(_rows(batch)), held[best][batch["fold"].to_numpy()])
            yield pd.DataFrame({"step": np.clip(np.round(raw * CURVE_STEPS), -CURVE_STEPS, 2 * CURVE_STEPS).astype("int64"), "y": batch["y"]})

    steps = (rows.mapInPandas(outside, "step long, y double").groupBy("step")
             .agg(F.avg("y").alias("y"), F.count("*").alias("n")).orderBy("step").toPandas())
    model.at = steps["step"].to_numpy() / CURVE_STEPS
    model.curve = isotonic(steps["y"].to_numpy(), steps["n"].to_numpy())
    return model


def score_quality(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, for rows of ``add_statistics``."""
    def run(batches):
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": model.score(_rows(batch))})
    return stats.select("doc_id", "x").mapInPandas(run, "doc_id long, score double")


def is_held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document is kept from learning: the checksum of its id as text decides."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(parts)) == part, F.lit(False))


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from ``labels`` (``doc_id``, ``quality``) of documents that are not held out, and score all.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted``. Labels other than 0 and 1 and
    labels without a document are ignored.
    """
    stats = materialize(add_statistics(docs))
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("y"))
    model = fit_quality(stats.where(~is_held_out(F.col("doc_id"), 3, 1)).join(known, "doc_id"))
    return score_quality(stats, model).select(
        "doc_id", is_held_out(F.col("doc_id"), 3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality as its labels mark it."""
    return classify_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
