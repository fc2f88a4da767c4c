"""Language identification by a small bidirectional gated recurrent network over bytes.

The network reads words byte by byte in both directions and gives every position a probability for
each language; a document's is the mean over all its positions. It is trained in numpy by
backpropagation through time. Words repeat, so each task reads a word once and reuses the result.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spantrail.llm.quality import is_held_out
from spantrail.llm.tables import read_table

UNITS = 8
STRETCH = 16              # longer words are read in stretches of this many bytes
SAMPLE_DOCS = 300         # documents drawn for training, for each language
SAMPLE_WORDS = 3_000       # drawn from each of these documents
STEPS = 400
BATCH = 512
RATE = 0.02
KNOWN_WORDS = 1_000_000
READ_DOCS = 500           # documents whose new words are read together
UNDETERMINED = "und"


def as_bytes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Codes (words, positions), 256 past a word's end, and which positions are in a word."""
    width = max(map(len, words))
    codes = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width).astype(np.int64)
    inside = np.arange(width) < np.fromiter(map(len, words), np.int64, len(words))[:, None]
    return np.where(inside, codes, 256), inside


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteNetwork:
    """Two gated recurrent layers, one for each direction, and a softmax over both at every position."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        draw = lambda *shape: (rng.normal(size=shape) * 0.3).astype(np.float32)
        self.p = {"out": draw(2 * UNITS, len(languages)), "bias": np.zeros(len(languages), np.float32)}
        for d in ("f", "b"):
            # Gates: update, reset, candidate. A byte's row of ``in`` is its share of all three.
            self.p |= {f"in_{d}": draw(257, 3 * UNITS), f"gate_{d}": draw(UNITS, 2 * UNITS), f"cand_{d}": draw(UNITS, UNITS)}

    def _read(self, codes: np.ndarray, inside: np.ndarray, d: str, keep: list | None = None) -> np.ndarray:
        n, width = codes.shape
        h, u = np.zeros((n, UNITS), np.float32), UNITS
        states = np.zeros((width, n, UNITS), np.float32)
        for t in range(width) if d == "f" else reversed(range(width)):
            x = self.p[f"in_{d}"][codes[:, t]]
            gates = _sigmoid(x[:, :2 * u] + h @ self.p[f"gate_{d}"])
            update, reset = gates[:, :u], gates[:, u:]
            new = np.tanh(x[:, 2 * u:] + (reset * h) @ self.p[f"cand_{d}"])
            old, update = h, update * inside[:, t, None]
            h = old + update * (new - old)
            states[t] = h
            if keep is not None:
                keep.append((t, old, update, reset, new))
        return states

    def positions(self, codes: np.ndarray, inside: np.ndarray) -> np.ndarray:
        """Log probability of each language at each position: (positions, words, languages)."""
        both = np.concatenate([self._read(codes, inside, d) for d in ("f", "b")], axis=2)
        logits = both @ self.p["out"] + self.p["bias"]
        logits -= logits.max(2, keepdims=True)
        return logits - np.log(np.exp(logits).sum(2, keepdims=True))

    def gradients(self, codes: np.ndarray, inside: np.ndarray, label: np.ndarray) -> tuple[float, dict]:
        """Mean cross-entropy over positions, and its gradients by backpropagation through time."""
        kept: dict[str, list] = {"f": [], "b": []}
        both = np.concatenate([self._read(codes, inside, d, kept[d]) for d in ("f", "b")], axis=2)
        logits = both @ self.p["out"] + self.p["bias"]
        chance = np.exp(logits - logits.max(2, keepdims=True))
        chance /= chance.sum(2, keepdims=True)
        mask = inside.T[:, :, None] / np.float32(inside.sum())
        truth = np.eye(len(self.languages), dtype=np.float32)[label][None]
        loss = -float((np.log((chance * truth).sum(2) + 1e-9) * mask[:, :, 0]).sum())
        wrong = ((chance - truth) * mask).astype(np.float32)
        g = {k: np.zeros_like(v) for k, v in self.p.items()}
        g["out"] = np.einsum("tnh,tnl->hl", both, wrong)
        g["bias"] = wrong.sum((0, 1))
        back = wrong @ self.p["out"].T
        for d, part in (("f", slice(0, UNITS)), ("b", slice(UNITS, None))):
            gate, cand = self.p[f"gate_{d}"], self.p[f"cand_{d}"]
            flow = np.zeros_like(kept[d][0][1])
            for t, old, update, reset, new in reversed(kept[d]):
                flow = flow + back[t, :, part]
                d_new = flow * update * (1 - new * new)
                # Past a word's end the update is held at 0, so nothing flows into its gate.
                d_update = flow * (new - old) * update * (1 - update) * inside[:, t, None]
                d_held = d_new @ cand.T
                d_gates = np.hstack([d_update, d_held * old * reset * (1 - reset)])
                g[f"cand_{d}"] += (reset * old).T @ d_new
                g[f"gate_{d}"] += old.T @ d_gates
                np.add.at(g[f"in_{d}"], codes[:, t], np.hstack([d_gates, d_new]))
                flow = flow * (1 - update) + d_held * reset + d_gates @ gate.T
        return loss, g

    def train(self, words: list[bytes], labels: np.ndarray, steps: int = STEPS, seed: int = 0) -> float:
        """Fit by Adam on random words of at most ``STRETCH`` bytes; returns the last loss."""
        rng, loss = np.random.default_rng(seed), 0.0
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(words), BATCH)
            loss, g = self.gradients(*as_bytes([words[i] for i in pick]), labels[pick])
            rate = RATE * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for k, v in g.items():
                first[k] += 0.1 * (v - first[k])
                second[k] += 0.001 * (v * v - second[k])
                self.p[k] -= (rate * first[k] / (np.sqrt(second[k]) + 1e-8)).astype(np.float32)
        return loss

    def word_sums(self, words: list[bytes]) -> np.ndarray:
        """For each word: summed log probabilities, summed probabilities, and positions."""
        if max(map(len, words)) > STRETCH:
            parts = [[w[i:i + STRETCH] for i in range(0, len(w), STRETCH)] for w in words]
            starts = np.cumsum([0, *map(len, parts[:-1])])
            return np.add.reduceat(self.word_sums([p for w in parts for p in w]), starts)
        n = len(self.languages)
        sums = np.zeros((len(words), 2 * n + 1), np.float32)
        order = np.argsort(np.fromiter(map(len, words), np.int64, len(words)), kind="stable")
        for at in range(0, len(order), 4096):
            some = order[at:at + 4096]
            codes, inside = as_bytes([words[i] for i in some])
            logs = self.positions(codes, inside)
            mask = inside.T[:, :, None]
            sums[some] = np.hstack([(logs * mask).sum(0), (np.exp(logs) * mask).sum(0), inside.sum(1)[:, None]])
        return sums


def train_on(docs: DataFrame, seed: int = 0) -> ByteNetwork | None:
    """Train on ``doc_id``, ``text`` and ``lang``, or return None where no row has a language.

    Up to ``SAMPLE_DOCS`` documents of each language are drawn by a hash of their id, and from each
    of them up to ``SAMPLE_WORDS`` words, spread over the whole text. Longer words count in pieces.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    draw = Window.partitionBy("lang").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
    ids = usable.select("doc_id", "lang").withColumn("n", F.row_number().over(draw)).where(F.col("n") <= SAMPLE_DOCS)
    pieces = F.regexp_extract_all("text", F.lit(rf"\S{{1,{STRETCH}}}"), F.lit(0))
    drawn = F.slice(F.array_sort(F.transform(pieces, lambda w, i: F.struct(F.xxhash64(F.lit(seed), i).alias("at"), w.alias("word")))),
                    1, SAMPLE_WORDS)
    chosen = (usable.join(ids.select("doc_id").distinct().hint("broadcast"), "doc_id", "left_semi")
              .select("lang", drawn["word"].alias("words")))
    rows = sorted((r["lang"], r["words"]) for r in chosen.collect())
    words = [(w[i:i + STRETCH], lang) for lang, found in rows for w in map(str.encode, found)
             for i in range(0, len(w), STRETCH)]
    if not words:
        return None
    languages = sorted({lang for _, lang in words})
    place = {lang: i for i, lang in enumerate(languages)}
    labels = np.array([place[lang] for _, lang in words])
    # Languages weigh alike: each gives as many words as the largest.
    rng, most = np.random.default_rng(seed), np.bincount(labels).max()
    even = np.concatenate([rng.choice(np.flatnonzero(labels == i), most) for i in range(len(languages))])
    network = ByteNetwork(languages, seed)
    network.train([words[i][0] for i in even], labels[even], seed=seed)
    return network


def predict_language(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the mean probability of that language over the text.

    A text that is null or has no letter, and any text without a network, is ``und`` with score 0.
    """
    def run(batches):
        known: dict[bytes, int] = {}
        n = len(network.languages)
        sums = np.zeros((1 << 16, 2 * n + 1), np.float32)
        for batch in batches:
            for at in range(0, len(batch), READ_DOCS):
                some = batch.iloc[at:at + READ_DOCS]
                texts = [t.encode("utf-8").split() if t and any(map(str.isalpha, t)) else [] for t in some["text"]]
                words = set().union(*texts)
                if len(known) + len(words) > KNOWN_WORDS:
                    known.clear()
                new = [w for w in words if w not in known]
                first = len(known)
                while first + len(new) > len(sums):
                    sums = np.concatenate([sums, np.zeros_like(sums)])
                if new:
                    sums[first:first + len(new)] = network.word_sums(new)
                    known.update(zip(new, range(first, first + len(new))))
                sizes = np.fromiter(map(len, texts), np.int64, len(texts))
                totals = np.zeros((len(texts), 2 * n + 1))
                if sizes.any():
                    found = sums[np.fromiter(map(known.__getitem__, chain.from_iterable(texts)), np.int64, sizes.sum())]
                    totals[sizes > 0] = np.add.reduceat(found, (np.cumsum(sizes) - sizes)[sizes > 0], dtype=np.float64)
                best = totals[:, :n].argmax(1)
                score = totals[np.arange(len(some)), n + best] / np.maximum(totals[:, -1], 1)
                yield pd.DataFrame({"doc_id": some["doc_id"].astype("Int64"), "score": np.minimum(score, 1),
                                    "lang_pred": [network.languages[b] if t else UNDETERMINED for b, t in zip(best, texts)]})

    if network is None:
        return docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, score double, lang_pred string")


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from the languages of documents that are not held out, and predict those of all."""
    network = train_on(docs.where(~is_held_out(F.col("doc_id"), 4, 2)))
    return predict_language(docs, network).select(
        "doc_id", is_held_out(F.col("doc_id"), 4, 2).alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document."""
    return identify_languages(read_table(spark, data_dir, "documents"))
