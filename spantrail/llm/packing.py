"""Packing documents into token sequences of one length with little padding.

Every document is tokenized, closed with an end token and cut every ``capacity`` tokens. The pieces
are dealt at random into groups; each group packs its pieces on its own, longest first, into the
first sequence with room for them. A tournament tree over the sequences' free room, where a node
holds the most room below it, finds that sequence in logarithmic time.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from itertools import chain

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spantrail.llm.tables import read_table
from spantrail.session import materialize

CAPACITY = 2048
END_TOKEN = 1
GROUP_PIECES = 8192
KNOWN_WORDS = 800_000
READ_DOCS = 250           # documents whose new words are tokenized together

# How byte-level BPE cuts a text before merging, and the one token that stands for its own text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit numbers.

    A token never spans the gap before a space that a visible character follows, so such a text can
    be tokenized word by word. Words repeat: the ids of up to ``KNOWN_WORDS`` are kept. A text with
    runs of white space that hold spaces is tokenized whole.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self.after_space = np.zeros(len(ranks) + 1, bool)
        self.after_space[[i for token, i in ranks.items() if token.startswith(b" ")]] = True
        self.known: dict[str, bytes | None] = {}

    def encode(self, text: str) -> bytes:
        special = END_OF_TEXT in text
        ids = self.encoding.encode(text, allowed_special="all") if special else self.encoding.encode_ordinary(text)
        return array("I", ids).tobytes()

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        plain = [w for w in new if w and not w[0].isspace() and not w[-1].isspace() and END_OF_TEXT not in w]
        ids = self.encode("".join(" " + w for w in plain))
        starts = np.flatnonzero(self.after_space[np.frombuffer(ids, np.uint32)]) * 4
        if len(starts) == len(plain):
            self.known.update((w, ids[i:j]) for w, i, j in zip(plain, starts.tolist(), [*starts[1:].tolist(), len(ids)]))
        for w in new:
            if w not in self.known:
                # Nothing, or white space, after a space: the run it is in must be seen whole.
                self.known[w] = self.encode(" " + w) if w and not w[0].isspace() else None

    def __call__(self, texts: list[str]) -> list[bytes]:
        split = [t.split(" ") for t in texts]
        self._learn(set(chain.from_iterable(split)))
        found = []
        for text, (first, *rest) in zip(texts, split):
            try:
                found.append(self.encode(first) + b"".join(map(self.known.__getitem__, rest)))
            except TypeError:  # a word that cannot be told without those around it
                found.append(self.encode(text))
        return found


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ids of a byte-level BPE vocabulary: a base64 token and its id on each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(i) for token, i in map(bytes.split, f)}


def token_pieces(docs: DataFrame, ranks: dict[bytes, int], capacity: int = CAPACITY, end_token: int = END_TOKEN) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and cut each document every ``capacity`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``ids_crc32`` and ``doc_tokens``. A null text is
    empty, and an empty one is the end token alone. ``ranks`` is a vocabulary as ``read_ranks``
    gives it, so executors need no copy of its file.
    """
    def cut(batches):
        ids, end = WordTokenizer(ranks), array("I", [end_token]).tobytes()
        for batch in batches:
            rows = []
            texts = batch["text"].tolist()
            tokenized = chain.from_iterable(ids(texts[i:i + READ_DOCS]) for i in range(0, len(texts), READ_DOCS))
            for doc_id, tokens in zip(batch["doc_id"], tokenized):
                tokens += end
                total = len(tokens) // 4
                for start in range(0, total, capacity):
                    piece = tokens[4 * start:4 * (start + capacity)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def first_fit(lengths: list[int], capacity: int) -> list[int]:
    """Bin of each length, taken in the given order: the first with enough room left.

    ``lengths`` must be between 1 and ``capacity``.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins = []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins.append(node - leaves)
        room[node] -= length
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins


def pack(pieces: DataFrame, capacity: int = CAPACITY, seed: int = 0, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length``, ``doc_id`` and ``start``.

    Pieces lie in a sequence without gaps from 0. Groups hold about ``group_pieces`` pieces
    whatever the input's size; sequence numbers are unique but not consecutive. Repeated rows are
    packed one by one.
    """
    pieces = materialize(pieces)
    groups = pieces.count() // group_pieces + 1

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], kind="stable")
        group["sequence_id"] = first_fit(group["length"].tolist(), capacity)
        group["offset"] = group.groupby("sequence_id")["length"].cumsum() - group["length"]
        group["sequence_id"] += group["_group"].astype("int64") * 2 ** 32
        return group.drop(columns="_group")

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "start"), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(fill, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``; the vocabulary defaults to ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(token_pieces(docs, read_ranks(path)))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))
