"""Collocations: phrases whose words occur together far more often than apart.

Words get ids by falling frequency, so that the pairs of frequent words fill a small square of the
table of all pairs. That table is cut into tiles. Tiles that hold many pairs are counted by direct
address, the others as a sorted list of coordinates. Frequent pairs are ranked in turn and take the
place of words: two phrases that overlap in all but their outer words make the next longer phrase.

Texts are encoded once, in blocks. A block carries its own dictionary, so no task needs the whole
vocabulary, and only ids that are frequent over the whole corpus come back to it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import reduce
from itertools import count
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spantrail.llm.tables import read_table, shuffle_width
from spantrail.session import materialize

LONGEST = 5               # words in a phrase
MIN_COUNT = 100
TOP = 2000                # phrases reported for each language
NO_LANG = "und"

BLOCK_WORDS = 1 << 21     # encoded together; a longer text makes a longer block
SIDE = 1024               # ids along a tile's edge
TILES = 64                # tiles along the table's edge; the last ones hold all higher ids
DENSE = SIDE * SIDE // 64 # pairs from which a tile is counted by direct address

BREAKS = bytes.maketrans(b".,;:!?\n\v\f\r", b"." * 10)


def split_words(text: str) -> list[bytes]:
    """Words of a text with A-Z lower-cased, and ``.`` wherever a phrase can't go on."""
    return text.encode("utf-8").lower().translate(BREAKS).replace(b".", b" . ").split()


#: Rows without a part hold a block: the codes of its words in order, and how many words of each language
#: it has. Rows with one hold the words that the block's dictionary has in this part of all words.
ENCODED = "block long, part int, langs array<string>, words array<string>, counts array<long>, codes binary"


def _encode(parts: int):
    """Texts to blocks, with a dictionary of its own for each."""
    def block(number: int, ids: dict, texts: list) -> pd.DataFrame:
        codes = np.concatenate(texts)
        counts = np.bincount(codes, minlength=1 + sum(len(known) - 1 for known in ids.values()))
        held, sizes = defaultdict(list), []
        for lang, known in ids.items():
            salt = crc32(lang.encode("utf-8"))
            sizes.append(int(sum(counts[code] for code in known.values() if code)))
            for word, code in known.items():
                if code:
                    held[crc32(word, salt) % parts].append((lang, word.decode("utf-8"), counts[code], code))
        rows = [(None, list(ids), None, sizes, codes.tobytes())]
        for part, words in held.items():
            langs, words, n, own = zip(*words)
            rows.append((part, langs, words, n, np.array(own, np.int32).tobytes()))
        found = pd.DataFrame(rows, columns=["part", "langs", "words", "counts", "codes"]).astype({"part": "Int32"})
        found.insert(0, "block", (TaskContext.get().partitionId() << 32) + number)
        return found

    def start():
        fresh = count(1)                       # 0: no word
        return defaultdict(lambda: defaultdict(fresh.__next__, {b".": 0})), [], 0

    def run(batches):
        number, (ids, texts, held) = 0, start()
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                words = split_words(text)
                texts += [np.fromiter(map(ids[lang].__getitem__, words), np.int32, len(words)), np.zeros(1, np.int32)]
                held += len(words)
                if held >= BLOCK_WORDS:
                    yield block(number, ids, texts)
                    number, (ids, texts, held) = number + 1, start()
        if held:
            yield block(number, ids, texts)
    return run


def _sum_words(parts: int, least: int):
    """Like :func:`_sum_part`, for words: the frequent ones in a row without a block, and their ids by the codes
    of each block that has any."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        totals: Counter = Counter()
        for row in rows.itertuples():
            for lang, word, n in zip(row.langs, row.words, row.counts):
                totals[lang, word] += n
        frequent = sorted((-n, *word) for word, n in totals.items() if n >= least)
        ids = {(lang, word): i * parts + int(rows["part"].iloc[0]) for i, (_, lang, word) in enumerate(frequent)}
        out = []
        for row in rows.itertuples():
            named = np.fromiter((ids.get(x, -1) for x in zip(row.langs, row.words)), np.int64, len(row.words))
            if (named >= 0).any():
                out.append((row.block, _pack([np.frombuffer(row.codes, np.int32)[named >= 0], named[named >= 0]]), None, None, None, None))
        if frequent:
            n, langs, words = zip(*frequent)
            out.append((None, None, langs, words, list(ids.values()), [-x for x in n]))
        return pd.DataFrame(out, columns=["block", "packed", "langs", "words", "ids", "counts"]).astype({"block": "Int64"})
    return run


def count_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of the ids ``a[i]``, ``b[i]`` (from 0, frequent ones first) and their counts."""
    tile = (np.minimum(a // SIDE, TILES - 1) * TILES + np.minimum(b // SIDE, TILES - 1)).astype(np.uint16)
    order = np.argsort(tile, kind="stable")
    a, b = a[order], b[order]
    sizes = np.bincount(tile, minlength=TILES * TILES)
    ends = np.cumsum(sizes)
    last = np.arange(TILES * TILES)
    dense = (sizes >= DENSE) & (last // TILES < TILES - 1) & (last % TILES < TILES - 1)
    found = []
    for t in np.flatnonzero(dense):
        x, y = t // TILES * SIDE, t % TILES * SIDE
        mine = slice(ends[t] - sizes[t], ends[t])
        cells = np.bincount((a[mine] - x) * SIDE + b[mine] - y, minlength=SIDE * SIDE)
        used = np.flatnonzero(cells)
        found.append((used // SIDE + x, used % SIDE + y, cells[used]))
    rest = ~np.repeat(dense, sizes)
    a, b = a[rest], b[rest]
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])][:len(a)])
    found.append((a[first], b[first], np.diff(np.r_[first, len(a)])))
    return tuple(np.concatenate(x) for x in zip(*found))


def _pack(columns: list[np.ndarray]) -> bytes:
    """Columns of equal length, compressed. The first should be sorted, as its steps are what is kept."""
    flat = np.stack([np.diff(columns[0], prepend=0), *columns[1:]]).astype(np.int64)
    return np.int64(flat.size).tobytes() + pa.compress(flat.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, columns: int) -> np.ndarray:
    size = int(np.frombuffer(packed[:8], np.int64)[0])
    flat = np.frombuffer(pa.decompress(packed[8:], 8 * size, codec="zstd", asbytes=True), np.int64).reshape(columns, -1).copy()
    flat[0] = np.cumsum(flat[0])
    return flat


#: Rows without a part hold a block: where its frequent phrases start and which they are. Rows with one
#: hold the pairs of neighbours that a block has in this part of all pairs, and how often.
BLOCK = "block long, part int, packed binary"


def _block(block: int, at: np.ndarray, ids: np.ndarray, parts: int) -> pd.DataFrame:
    """A block's rows, from the places where phrases start and their ids."""
    near = np.flatnonzero(np.diff(at) == 1)
    a, b, n = count_pairs(ids[near], ids[near + 1])
    part = (a * 0x9E3779B1 + b * 0x85EBCA77) % 0x7FFFFFFF % parts
    order = np.lexsort((b, a, part))
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    held = [(p, order[edges[p]:edges[p + 1]]) for p in range(parts) if edges[p] < edges[p + 1]]
    packed = [_pack([at, ids]), *(_pack([a[x], b[x], n[x]]) for _, x in held)]
    return pd.DataFrame({"block": block, "part": pd.array([None, *(p for p, _ in held)], "Int32"), "packed": packed})


def _name_words(parts: int):
    """Give the words of encoded blocks their ids over all texts."""
    def run(batches):
        for batch in batches:
            for row in batch.itertuples():
                codes = np.frombuffer(row.codes, np.int32)
                name = np.full(codes.max() + 1, -1)
                code, named = np.concatenate([_unpack(x, 2) for x in row.known], axis=1)
                name[code] = named
                ids = name[codes]
                at = np.flatnonzero(ids >= 0)
                yield _block(row.block, at, ids[at], parts)
    return run


def _name_pairs(parts: int):
    """Replace the phrases of blocks by the frequent ones that are a word longer."""
    def run(batches):
        for batch in batches:
            for row in batch.itertuples():
                at, ids = _unpack(row.packed, 2)
                near = np.flatnonzero(np.diff(at) == 1)
                a, b, name = np.concatenate([_unpack(x, 3) for x in row.known], axis=1)
                width = max(int(b.max()), int(ids.max())) + 1
                order = np.argsort(a * width + b)
                known, pairs = (a * width + b)[order], ids[near] * width + ids[near + 1]
                found = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
                hit = known[found] == pairs
                yield _block(row.block, at[near[hit]], name[order[found[hit]]], parts)
    return run


def _sum_part(parts: int, least: int):
    """Add up one part of all pairs over all blocks. Returns the frequent ones in a row without a block, and
    for each block those that it has, with their ids.

    Parts are dealt by hash, so a pair's place by frequency within its part, times the number of
    parts, is close to its rank among all.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        own = [_unpack(x, 3) for x in rows["packed"]]
        a, b, n = np.concatenate(own, axis=1)
        order = np.lexsort((b, a))
        a, b = a[order], b[order]
        first = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
        totals = np.add.reduceat(n[order], first)
        ranked = np.argsort(-totals, kind="stable")
        ids = np.empty(len(first), np.int64)
        ids[ranked] = np.arange(len(first)) * parts + rows["part"].iloc[0]
        ids[totals < least] = -1
        kept = np.flatnonzero(ids >= 0)
        if not len(kept):
            return pd.DataFrame({"block": [], "packed": []})
        named = np.empty(len(a), np.int64)
        named[order] = np.repeat(ids, np.diff(np.r_[first, len(a)]))
        out = [(None, _pack([a[first[kept]], b[first[kept]], ids[kept], totals[kept]]))]
        ends = np.cumsum([x.shape[1] for x in own])
        for block, (x, y, _), mine in zip(rows["block"], own, np.split(named, ends[:-1])):
            if (mine >= 0).any():
                out.append((block, _pack([x[mine >= 0], y[mine >= 0], mine[mine >= 0]])))
        return pd.DataFrame(out, columns=["block", "packed"]).astype({"block": "Int64"})
    return run


def _pair_rows(batches):
    for batch in batches:
        for packed in batch["packed"]:
            yield pd.DataFrame(_unpack(packed, 4).T, columns=["a", "b", "id", "n"])


def _known(summed: DataFrame) -> DataFrame:
    """The ids that each block gets back, from all parts."""
    return summed.where("block is not null").groupBy("block").agg(F.collect_list("packed").alias("known"))


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """Count phrases of one to ``longest`` words in ``docs`` (``lang``, ``text``), for each language.

    Returns the phrases that occur at least ``least`` times, ``lang``, ``words`` (an array), ``n`` and
    ``in_longer`` (whether a phrase with one word more occurs as often), and the number of all words,
    ``lang`` and ``total``. Occurrences may overlap; none goes across punctuation or a line's end. A
    null text is empty and a null ``lang`` is the language :data:`NO_LANG`.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANG)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    parts = shuffle_width(docs.sparkSession)
    encoded = materialize(texts.mapInPandas(_encode(parts), ENCODED))
    blocks = encoded.where("part is null")
    totals = blocks.select(F.explode(F.arrays_zip("langs", "counts")).alias("x")).groupBy(F.col("x.langs").alias("lang")).agg(
        F.sum("x.counts").alias("total"))

    summed = materialize(encoded.where("part is not null").groupBy("part").applyInPandas(
        _sum_words(parts, least), "block long, packed binary, langs array<string>, words array<string>, ids array<long>, counts array<long>"))
    blocks = materialize(blocks.select("block", "codes").join(_known(summed), "block").mapInPandas(_name_words(parts), BLOCK))
    level = summed.where("block is null").select(F.explode(F.arrays_zip("langs", "words", "ids", "counts")).alias("x")).select(
        F.col("x.ids").alias("id"), F.col("x.langs").alias("lang"), F.array("x.words").alias("words"), F.col("x.counts").alias("n"))
    levels = [level.withColumn("in_longer", F.lit(False))]
    for length in range(2, longest + 1):
        summed = materialize(blocks.where("part is not null").groupBy("part").applyInPandas(_sum_part(parts, least), "block long, packed binary"))
        ranked = summed.where("block is null").select("packed").mapInPandas(_pair_rows, "a long, b long, id long, n long")
        head = level.select(F.col("id").alias("a"), "lang", "words", F.col("n").alias("n_a"))
        tail = level.select(F.col("id").alias("b"), F.element_at("words", -1).alias("last"), F.col("n").alias("n_b"))
        longer = materialize(ranked.join(head, "a").join(tail, "b"))
        as_often = longer.select(F.explode(F.array(F.when(F.col("n") == F.col("n_a"), F.col("a")), F.when(F.col("n") == F.col("n_b"), F.col("b")))).alias("id"))
        held = as_often.where("id is not null").distinct().withColumn("held", F.lit(True))
        levels[-1] = level.join(held, "id", "left").withColumn("in_longer", F.coalesce("held", F.lit(False))).drop("held")
        level = longer.select("id", "lang", F.concat("words", F.array("last")).alias("words"), "n")
        levels.append(level.withColumn("in_longer", F.lit(False)))
        if length < longest:
            blocks = materialize(blocks.where("part is null").select("block", "packed").join(_known(summed), "block").mapInPandas(_name_pairs(parts), BLOCK))
    return materialize(reduce(DataFrame.unionByName, levels).drop("id")), materialize(totals)


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each language by how much their parts attract
    each other.

    A phrase that occurs ``a`` times is cut in two after each word; the parts occur ``l`` and ``r`` times
    among ``n`` words. Its ``score`` is ``1000 * a * n / (l * r)``, rounded down, of the cut with the
    lowest; ties go to the first cut. Phrases that occur only within a longer one of up to ``longest``
    words are left out. Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` and
    ``score``. Repeated rows count each time; an empty table gives no rows.
    """
    phrases, totals = frequent_phrases(docs, longest, least)
    mine = phrases.where((F.size("words") > 1) & ~F.col("in_longer")).select("lang", "words", F.col("n").alias("a"))
    cuts = mine.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "*", F.slice("words", F.lit(1), F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    parts = phrases.select("lang", "words", "n")
    both = cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"]).join(parts.toDF("lang", "right", "r"), ["lang", "right"]).join(
        totals.withColumnRenamed("total", "n"), "lang")
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    scored = both.withColumn("num", F.lit(1000).cast("decimal(4,0)") * F.col("a").cast("decimal(15,0)") * F.col("n").cast("decimal(17,0)"))
    scored = scored.withColumn("den", wide("l") * wide("r")).withColumn("score", F.expr("num div den"))
    best = scored.groupBy("lang", "words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("x")).select(
        "lang", F.array_join("words", " ").alias("phrase"), "a", "x.l", "x.r", "n", "x.score")
    # First within parts of a language, so that no task ranks all phrases of one.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(shuffle_width(docs.sparkSession)))
    first = best.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return first.where(F.col("rank") <= top).withColumn("rank", rank).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
