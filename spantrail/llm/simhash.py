"""Near-duplicate documents by SimHash, compared bit plane by bit plane.

A fingerprint's bit is set if it is set in more than half of the hashes of the document's shingles.
Two fingerprints within ``radius`` bits agree on at least two of ``radius + 2`` blocks of bits, so only
fingerprints that share two blocks are compared. They are compared in sets, stored vertically: bit
*p* of all fingerprints of a set lies together in one row of machine words. XOR with a query's bit
gives 64 differences at once, which carry-save counters add up bit by bit; a counter that passes the
radius sticks, and a set is given up as soon as all have.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spantrail.llm.components import connected_components, merge_labels
from spantrail.llm.tables import join_counted, read_table, shuffle_width
from spantrail.session import materialize

SHINGLE_WORDS = 3
RADIUS = 3
BITS = 64
SET_ROWS = 1024           # fingerprints compared together
SPLIT_ROWS = 4096         # a larger bucket is compared as pairs of parts
QUERIES = 256
FIRST_PLANES = 24         # after these, unlike fingerprints have passed the radius


def simhash(text: str, width: int = SHINGLE_WORDS) -> int:
    """SimHash of a text over shingles of ``width`` words; 0 without words.

    A-Z are lower-cased; words are stretches without ASCII white space. A text of fewer words is
    one shingle. Shingles count as often as they occur.
    """
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    hashed = xxhash.xxh64_intdigest
    shingles = [b" ".join(s) for s in zip(*(words[i:] for i in range(width)))] or [b" ".join(words)]
    hashes = np.fromiter((hashed(s, 42) for s in shingles), np.uint64, len(shingles))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def add_simhash(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the SimHash of ``text`` as a signed long. A null text is empty."""
    def run(batches):
        for batch in batches:
            bits = np.array([simhash(t, width) for t in batch["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "bits": bits})
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(run, "doc_id long, bits long")


def _add_planes(planes: np.ndarray, flips: np.ndarray, count: list[np.ndarray], far: np.ndarray) -> None:
    """Add each plane's differences to the counters of 64 distances a word; ``far`` marks overflows."""
    for plane, flip in zip(planes, flips):
        carry = plane ^ flip
        for c in count:
            kept = c & carry
            c ^= carry
            carry = kept
        far |= carry


def near_pairs(prints: np.ndarray, radius: int):
    """Yield index arrays ``i``, ``j`` (i < j) of fingerprints (uint64) at most ``radius`` bits apart."""
    n, full = len(prints), np.uint64(0xFFFFFFFFFFFFFFFF)
    bits = np.unpackbits(prints.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").T
    padded = np.zeros((BITS, -(-n // 64) * 64), np.uint8)
    padded[:, :n] = bits
    planes = np.packbits(padded, axis=1, bitorder="little").view(np.uint64)
    flips = np.where(bits, full, np.uint64(0))
    size = radius.bit_length()
    start = (1 << size) - 1 - radius      # so that passing the radius carries out of the counters
    for at in range(0, n, QUERIES):
        mine = flips[:, at:at + QUERIES, None]
        shape = mine.shape[1], planes.shape[1]
        count = [np.full(shape, full if start >> b & 1 else 0, np.uint64) for b in range(size)]
        far = np.zeros(shape, np.uint64)
        _add_planes(planes[:FIRST_PLANES], mine[:FIRST_PLANES], count, far)
        # Words whose 64 fingerprints have all passed the radius are given up.
        query, word = np.nonzero(far != full)
        count, far = [c[query, word] for c in count], far[query, word]
        _add_planes(planes[FIRST_PLANES:, word], flips[FIRST_PLANES:, at + query], count, far)
        near = np.unpackbits((~far).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        cell, bit = np.nonzero(near)
        i, j = at + query[cell], 64 * word[cell] + bit
        later = (j > i) & (j < n)
        yield i[later], j[later]


def links_within(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint (uint64), the index of the first one that it is linked with, itself
    included, through any chain of steps of at most ``radius`` bits."""
    label = np.arange(len(prints))
    for i, j in near_pairs(prints, radius):
        label = merge_labels(label, i, j)
    return label


def _linked_sets(radius: int):
    """Compare rows that come sorted by bucket, many small buckets at a time."""
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        prints = rows["bits"].unique()
        first = links_within(prints.view(np.uint64), radius)
        other = first != np.arange(len(prints))
        return pd.DataFrame({"a": prints[other], "b": prints[first[other]]})

    def run(batches):
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = rows[["bucket", "part"]].to_numpy()
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            done = 0
            for start, end in zip(starts, starts[1:]):
                if end - done >= SET_ROWS:
                    yield link(rows.iloc[done:end])
                    done = end
            rest = rows.iloc[done:]
        if rest is not None and len(rest):
            yield link(rest)
    return run


def near_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct ``bits`` within ``radius`` of each other into
    groups. Of links inside a group, only enough to hold it together are returned."""
    blocks = radius + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    ones = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks)]
    masks = [m - (1 << 64) if m >> 63 else m for m in (ones[i] | ones[j] for i, j in combinations(range(blocks), 2))]
    table = F.array(*map(F.lit, masks))
    keyed = prints.select("bits", F.posexplode(table).alias("table", "mask")).select(
        "bits", F.xxhash64("table", F.col("bits").bitwiseAND(F.col("mask"))).alias("bucket"))
    large = keyed.groupBy("bucket").count().where(F.col("count") > SPLIT_ROWS).select(
        "bucket", F.ceil(F.col("count") / SPLIT_ROWS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    pair = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                       lambda i: F.least(i, own) * F.col("parts") + F.greatest(i, own))
    parts = join_counted(keyed, large, "bucket", "left").withColumn("part", F.explode(
        F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(pair))).drop("parts")
    dealt = parts.repartition(shuffle_width(prints.sparkSession), "bucket", "part").sortWithinPartitions("bucket", "part")
    return dealt.select("bits", "bucket", "part").mapInPandas(_linked_sets(radius), "a long, b long")


def duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) whose fingerprints are linked by steps of up to ``radius`` bits.

    Returns ``doc_id``, ``bits`` and ``component_id``, the smallest ``doc_id`` of the group. Texts
    without words share the fingerprint 0. An empty table gives no rows.
    """
    hashed = materialize(add_simhash(docs, width))
    prints = materialize(hashed.groupBy("bits").agg(F.min("doc_id").alias("first")))
    groups = connected_components(near_fingerprints(prints, radius)).withColumnRenamed("node", "bits")
    rooted = prints.join(groups, "bits", "left").withColumn("root", F.coalesce("component", "bits"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("bits", "component_id")
    return hashed.join(named, "bits").select("doc_id", "bits", "component_id")


def document_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it is in."""
    return duplicate_groups(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group."""
    kept = duplicate_groups(docs, width, radius).where("doc_id <=> component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")
