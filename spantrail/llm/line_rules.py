"""Quality rules for documents, and removal of lines that a host repeats from document to document.

Menus, notices and other boilerplate are lines that many different documents of one host share. Lines
are normalised and hashed, and the distinct texts that hold them are counted for each host. Lines
above the limit are removed, and documents that lose most of their words with them are rejected.
Copies of one text count once, so that a document isn't rejected for having been copied.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spantrail.llm.tables import read_table
from spantrail.session import materialize

MIN_WORDS = 20            # shorter documents fail
MAX_REPEATED = 30         # per cent of words in repeated windows
WINDOW = 8                # words
LINE_SHARE = 0.02         # a line is boilerplate if over this share of a host's distinct texts hold it,
LINE_TEXTS = 10           # and over this many
MAX_REMOVED = 0.5         # documents that lose more than this share of their words are rejected

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
DIGITS = re.compile(rb"[0-9]+")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
TEXT_KEY = ["_host", "_text_a", "_text_b"]


def repeated_words(words: list, window: int = WINDOW) -> int:
    """Number of words that lie in a window of ``window`` words (a power of two) found at least twice."""
    if len(words) <= window:
        return 0
    known: dict = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    reach = 1
    while reach < window:  # ids of stretches twice as long, from pairs of ids
        pairs = ids[:-reach] * len(words) + ids[reach:]
        distinct, ids = np.unique(pairs, return_inverse=True)
        if len(distinct) == len(pairs):
            return 0
        reach *= 2
    starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
    edge = np.zeros(len(words) + 1, np.int64)
    edge[starts] += 1
    edge[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(edge)))


def line_key(line: bytes) -> int:
    """Hash of a line without regard to case (A-Z), white space and the digits of its numbers."""
    return xxhash.xxh64_intdigest(DIGITS.sub(b"0", b" ".join(line.lower().split()))) - (1 << 63)


def text_counts(text: str) -> dict:
    """The figures of :data:`COUNTS`, and the hash and number of words of every line that has any."""
    raw = text.encode("utf-8")
    words = raw.split()
    lines = [(line, len(line.split())) for line in raw.split(b"\n")]
    lines = [x for x in lines if x[1]]
    return {
        "n_words": len(words), "word_chars": len(text) - sum(map(text.count, SPACES)), "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": len(lines) - len({x for x, _ in lines}), "n_repeat_words": repeated_words(words),
        "_lines": [line_key(x) for x, _ in lines], "_sizes": [n for _, n in lines]}


def _text_key(host: str) -> list[Column]:
    """What names a text within its host. A null host is a host, a null text is empty."""
    text = F.coalesce("text", F.lit(""))
    return [F.xxhash64(host).alias("_host"), F.xxhash64(text).alias("_text_a"), F.xxhash64(F.lit(1), text).alias("_text_b")]


def _counted(docs: DataFrame, host: str) -> DataFrame:
    def run(batches):
        for batch in batches:
            found = pd.DataFrame([text_counts(t) for t in batch.pop("text")], columns=[*COUNTS, "_lines", "_sizes"])
            yield pd.concat([batch.reset_index(drop=True).astype({"doc_id": "Int64"}), found], axis=1)
    keyed = docs.select("doc_id", *_text_key(host), F.coalesce("text", F.lit("")).alias("text"))
    schema = ", ".join(["doc_id long", *(f"{c} long" for c in (*TEXT_KEY, *COUNTS)), "_lines array<long>", "_sizes array<int>"])
    return materialize(keyed.mapInPandas(run, schema))


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def _kept(max_removed: float) -> Column:
    return ~_base_failed() & (F.coalesce("n_removed_words", F.lit(0)) <= max_removed * F.col("n_words"))


def _removed(counted: DataFrame, share: float, least: int) -> DataFrame:
    """Texts that hold lines above the limit: their key, the lines, and how many words they take."""
    texts = counted.groupBy(*TEXT_KEY).agg(F.any_value(F.arrays_zip("_lines", "_sizes")).alias("lines"))
    lines = materialize(texts.select(*TEXT_KEY, F.explode("lines").alias("x")).groupBy(*TEXT_KEY, F.col("x._lines").alias("line")).agg(
        F.sum("x._sizes").alias("words")))
    hosts = texts.groupBy("_host").agg(F.count("*").alias("texts"))
    frequent = lines.groupBy("_host", "line").agg(F.count("*").alias("n")).where(F.col("n") > least).join(hosts, "_host").where(
        F.col("n") > share * F.col("texts")).select("_host", "line")
    return lines.join(frequent, ["_host", "line"]).groupBy(*TEXT_KEY).agg(
        F.sum("words").alias("n_removed_words"), F.collect_list("line").alias("removed_lines"))


def judge_documents(docs: DataFrame, host: str = "source", share: float = LINE_SHARE, least: int = LINE_TEXTS,
                    max_removed: float = MAX_REMOVED) -> DataFrame:
    """Judge every row of ``docs`` (``doc_id``, ``text`` and the column ``host``).

    Returns for each row its ``doc_id``, the columns of :data:`COUNTS`, ``base_failed`` (too few words,
    or too many in repeated windows), ``n_removed_words`` (in lines that over ``least`` texts and over
    ``share`` of all texts of the host hold) and ``kept``. A null text is empty and fails; rows with a
    null host form one host; repeated rows and ids are each judged; other columns are ignored. An empty
    table gives no rows.
    """
    counted = _counted(docs, host)
    judged = counted.drop("_lines", "_sizes").join(_removed(counted, share, least).drop("removed_lines"), TEXT_KEY, "left")
    return judged.select("doc_id", *COUNTS, _base_failed().alias("base_failed"),
                         F.coalesce("n_removed_words", F.lit(0)).alias("n_removed_words"), _kept(max_removed).alias("kept"))


def _without(text: pd.Series, lines: pd.Series) -> pd.Series:
    def left(t, gone):
        if t is None or gone is None:
            return t
        gone = set(gone)
        return b"\n".join(x for x in t.encode("utf-8").split(b"\n") if not x.split() or line_key(x) not in gone).decode("utf-8")
    return pd.Series([left(*x) for x in zip(text, lines)], dtype=object)


def clean_documents(docs: DataFrame, host: str = "source", share: float = LINE_SHARE, least: int = LINE_TEXTS,
                    max_removed: float = MAX_REMOVED) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_documents` keeps, their texts without the lines above the
    limit. All other columns stay as they are, whatever their names."""
    counted = _counted(docs, host)
    texts = counted.groupBy(*TEXT_KEY).agg(F.max("n_words").alias("n_words"), F.max("n_repeat_words").alias("n_repeat_words"))
    told = texts.join(_removed(counted, share, least), TEXT_KEY, "left").where(_kept(max_removed)).select(*TEXT_KEY, "removed_lines")
    rows = docs.select(F.struct("*").alias("doc"), *_text_key(host)).join(told, TEXT_KEY)
    without = F.pandas_udf(_without, StringType())
    return rows.select(F.col("doc").withField("text", without("doc.text", "removed_lines")).alias("doc")).select("doc.*")


def document_line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    return judge_documents(read_table(spark, data_dir, "documents")).drop("n_removed_words")
