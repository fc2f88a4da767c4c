"""Spelling variants: words one edit apart, found by k-d trees over letter counts.

One inserted, deleted or replaced letter changes a word's letter counts by at most two in all: one
count goes up, one goes down, or both. Words of one length lie in a k-d tree over their letter counts,
and words of that length and of the length below are looked up in it. A search enters a box only
while the box can still hold such counts; the letters themselves are then compared in order. The upper
levels of each tree, fitted on a sample, deal the words to tasks; every word is searched for.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spantrail.llm.tables import read_table
from spantrail.session import materialize

RUNS = "[A-Za-zÀ-ÿ]"
MIN_LETTERS = 7
MIN_COUNT = 2
FORM_RATIO = 10           # a form is found at least so many times as often as its variant
SLIP_EVERY = 31           # one run in so many loses a letter

SAMPLE_WORDS = 50_000     # that the upper levels of the trees are fitted on, at any size of the input
CELL_WORDS = 30_000       # that a task's tree should hold
LEAF_WORDS = 24
QUERIES = 4096            # looked up together
HELD_WORDS = 500_000      # counted by a task before it passes them on

LETTERS = 26 + 64         # a-z and U+00C0 to U+00FF
UP, DOWN = 1, 2           # what a searched word's counts may still do to meet those of a box


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``word`` and ``n``: how often each run of at least ``min_letters`` letters occurs.

    A-Z are lower-cased. With h the CRC-32 of ``<doc_id>:<run>``, a run whose h is a multiple of
    :data:`SLIP_EVERY` loses its letter ``h % length``, the same one each time: made-up slips of the
    pen, which give every corpus some variants. A null text has no words, a null id is empty.
    """
    runs = re.compile(f"{RUNS}{{{min_letters},}}")

    def slipped(run: str, start: int) -> str:
        raw = run.encode("utf-8").lower()
        h = crc32(raw, start)
        word = raw.decode("utf-8")
        return word if h % SLIP_EVERY else word[:h % len(word)] + word[h % len(word) + 1:]

    def run(batches):
        held: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                start = crc32(f"{doc_id}:".encode())
                for found, n in Counter(runs.findall(text)).items():
                    held[slipped(found, start)] += n
                if len(held) > HELD_WORDS:
                    yield pd.DataFrame({"word": list(held), "n": list(held.values())})
                    held.clear()
        yield pd.DataFrame({"word": list(held), "n": list(held.values())})

    texts = docs.where("text is not null").select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"), "text")
    found = texts.mapInPandas(run, "word string, n long").where(F.length("word") >= min_letters)
    return found.groupBy("word").agg(F.sum("n").alias("n"))


class Tree(NamedTuple):
    """Boxes of letter counts. Up to ``split``, a count goes to ``low``; a leaf has ``low`` < 0 and
    holds the points ``order[start:end]``."""
    dim: np.ndarray
    split: np.ndarray
    low: np.ndarray
    high: np.ndarray
    start: np.ndarray
    end: np.ndarray
    order: np.ndarray


def grow(counts: np.ndarray, leaf: int) -> Tree:
    """A k-d tree over the rows of ``counts``, cut along the widest-spread letter until a box holds
    ``leaf`` rows or rows without a difference."""
    order, nodes, todo = np.arange(len(counts)), [[0, 0, -1, -1, 0, len(counts)]], [0]
    while todo:
        at = todo.pop()
        start, end = nodes[at][4:]
        if end - start <= leaf:
            continue
        mine = order[start:end]
        box = counts[mine]
        dim = int(box.var(axis=0, dtype=np.float32).argmax())
        values = box[:, dim]
        split = int(np.median(values))
        if split == values.max():
            split -= 1
        below = values <= split
        if not below.any() or below.all():
            continue
        order[start:end] = np.concatenate([mine[below], mine[~below]])
        middle = start + int(below.sum())
        nodes[at][:4] = dim, split, len(nodes), len(nodes) + 1
        todo += [len(nodes), len(nodes) + 1]
        nodes += [[0, 0, -1, -1, start, middle], [0, 0, -1, -1, middle, end]]
    return Tree(*np.array(nodes, np.int64).T, order)


def boxes_within_edit(tree: Tree, counts: np.ndarray, may: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``counts`` with each leaf whose box can hold a word that differs by one count more
    (``may`` has :data:`UP`), one less (:data:`DOWN`) or both."""
    row, node = np.arange(len(counts)), np.zeros(len(counts), np.int64)
    may = np.full(len(counts), may, np.uint8)
    rows, leaves = [], []
    while len(row):
        leaf = tree.low[node] < 0
        rows.append(row[leaf])
        leaves.append(node[leaf])
        row, node, may = row[~leaf], node[~leaf], may[~leaf]
        split, value = tree.split[node], counts[row, tree.dim[node]].astype(np.int64)
        over = value > split
        step = np.where(over, DOWN, UP).astype(np.uint8)
        across = ((may & step) > 0) & (value == split + over)      # the other side is one count away
        near, far = np.where(over, tree.high[node], tree.low[node]), np.where(over, tree.low[node], tree.high[node])
        row = np.concatenate([row, row[across]])
        node = np.concatenate([near, far[across]])
        may = np.concatenate([may, may[across] ^ step[across]])
    return np.concatenate(rows or [row]), np.concatenate(leaves or [node])


def letter_rows(words: list[str]) -> np.ndarray:
    """Letters (1 to 90) of words of one length, a row for each word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
    return np.where(codes < 0xC0, codes - 96, codes - 0xC0 + 27).astype(np.uint8)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each row."""
    n, length = letters.shape
    cells = np.arange(n)[:, None] * LETTERS + letters - 1
    counts = np.bincount(cells.ravel(), minlength=n * LETTERS).reshape(n, LETTERS)
    return counts.astype(np.uint8 if length < 256 else np.int32)


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ in exactly one place."""
    return (a != b).sum(axis=1) == 1


def one_inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each row of ``long`` is the row of ``short`` with one letter more."""
    head = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= short.shape[1]


def _packed(letters: np.ndarray) -> np.ndarray:
    """Eight letters to a machine word."""
    padded = np.zeros((len(letters), -(-letters.shape[1] // 8) * 8), np.uint8)
    padded[:, :letters.shape[1]] = letters
    return padded.view(np.uint64)


#: Adds up over a word's letters, so that one letter more changes the sum by a power of four.
WEIGHTS = np.uint64(4) ** (np.arange(LETTERS + 1, dtype=np.uint64) % np.uint64(32))


def near_pairs(points: np.ndarray, asked: np.ndarray):
    """Yield indices (i of ``asked``, j of ``points``) of words one edit apart. Both hold letters; the
    rows of ``asked`` are as long as those of ``points`` or one letter shorter."""
    if not len(points) or not len(asked):
        return
    same = points.shape[1] == asked.shape[1]
    tree, counts = grow(letter_counts(points), LEAF_WORDS), letter_counts(asked)
    sizes = tree.end - tree.start
    if same:
        inside, outside = _packed(points), _packed(asked)
    else:
        inside, outside = WEIGHTS[points].sum(axis=1), WEIGHTS[asked].sum(axis=1)
    for at in range(0, len(asked), QUERIES):
        row, leaf = boxes_within_edit(tree, counts[at:at + QUERIES], UP | DOWN if same else UP)
        n = sizes[leaf]
        i = np.repeat(row + at, n)
        j = tree.order[np.repeat(tree.start[leaf] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        if same:
            differ = np.zeros(len(i), np.int64)
            for mine, theirs in zip(outside.T, inside.T):      # letters are below 128: adding 127 marks the unlike ones
                differ += np.bitwise_count(((mine[i] ^ theirs[j]) + np.uint64(0x7F7F7F7F7F7F7F7F)) & np.uint64(0x8080808080808080))
            found = differ == 1
        else:
            more = inside[j] - outside[i]
            found = (more & (more - np.uint64(1))) == 0
            found[found] = one_inserted(asked[i[found]], points[j[found]])
        yield i[found], j[found]


def _search(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words within one cell: for each word their number, and the most frequent one."""
    rows = rows.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)   # a row's place is its rank
    length = rows["word"].str.len().to_numpy()
    held = np.flatnonzero(rows["held"])
    n_near, best = np.zeros(len(rows), np.int64), np.full(len(rows), len(rows))
    if len(held):
        points = letter_rows(rows["word"].iloc[held].tolist())
        for shorter in (False, True):
            asked = np.flatnonzero(length == points.shape[1] - shorter)
            if not len(asked):
                continue
            for i, j in near_pairs(points, letter_rows(rows["word"].iloc[asked].tolist())):
                i, j = asked[i], held[j]
                for word, near in ((i, j), (j, i))[:1 + shorter]:   # words of one length are asked both ways
                    n_near += np.bincount(word, minlength=len(rows))
                    np.minimum.at(best, word, near)
    found = np.flatnonzero(n_near)
    near = rows.iloc[best[found]]
    return pd.DataFrame({"word": rows["word"].iloc[found].to_numpy(), "n_near": n_near[found], "near_n": near["n"].to_numpy(), "near": near["word"].to_numpy()})


def near_words(words: DataFrame, sample: int = SAMPLE_WORDS, cell_words: int = CELL_WORDS) -> DataFrame:
    """For each of the distinct ``words`` (``word``, ``n``) that has any words one edit away: how many
    (``n_near``), and the most frequent of them (``near``, ``near_n``; of ties the smallest).

    Words hold a-z and U+00C0 to U+00FF only. The trees that deal words to tasks are fitted on about
    ``sample`` words; they decide where a word is searched for, never whether.
    """
    total = words.count()
    drawn = words.where(F.pmod(F.xxhash64("word"), F.lit(max(total, 1))) < sample).select("word").toPandas()["word"]
    leaf = max(16, cell_words * len(drawn) // max(total, 1))
    trees = {length: grow(letter_counts(letter_rows(same.tolist())), leaf)._replace(order=None) for length, same in drawn.groupby(drawn.str.len())}
    whole = grow(np.zeros((1, LETTERS), np.uint8), 1)._replace(order=None)

    def deal(batches):
        for batch in batches:
            for length, rows in batch.groupby(batch["word"].str.len()):
                counts = letter_counts(letter_rows(rows["word"].tolist()))
                row, cell = boxes_within_edit(trees.get(length, whole), counts, 0)
                home = cell[np.argsort(row)]
                for target, may in ((length, UP | DOWN), (length + 1, UP)):
                    row, cell = boxes_within_edit(trees.get(target, whole), counts, may)
                    yield rows.iloc[row].assign(length=target, cell=cell, held=(cell == home[row]) & (target == length))

    dealt = words.select("word", "n").mapInPandas(deal, "word string, n long, length long, cell long, held boolean")
    found = dealt.groupBy("length", "cell").applyInPandas(_search, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.n")).alias("near_n"), F.col("best.word").alias("near"))


def group_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Trace each of the distinct ``words`` (``word``, ``n``) to the form that it is a variant of.

    Returns ``word``, ``n``, ``n_near`` (words one edit away), ``form`` and ``form_n`` (the most frequent
    of these, if it occurs at least ``ratio`` times as often; ties go to the smallest) and ``root``
    (the last form that following forms leads to, the word itself if it has none). An empty table
    gives no rows.
    """
    near = words.join(near_words(words), "word", "left")
    is_form = F.col("near_n") >= ratio * F.col("n")
    told = materialize(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near")).alias("form"),
                                   F.when(is_form, F.col("near_n")).alias("form_n")))
    steps = told.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is ratio times as frequent as the last, so chains are short; each pass doubles the reach.
    most, longest = told.agg(F.max("n")).first()[0] or 1, 0
    while most >= ratio > 1:
        most, longest = most // ratio, longest + 1
    for _ in range(longest.bit_length()):
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = materialize(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return told.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longer words of all documents, each with the form and the root that it is a variant of."""
    words = materialize(word_counts(read_table(spark, data_dir, "documents")).where(F.col("n") >= MIN_COUNT))
    return group_variants(words)
