import random
import re
from collections import Counter, defaultdict

import numpy as np

from spantrail.llm import phrases
from spantrail.llm.phrases import collocations, count_pairs


def plain_collocations(rows, least, top):
    """Every phrase of every piece, counted in memory."""
    found = defaultdict(Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, 6):
                found[lang or "und"].update(zip(*(words[i:] for i in range(size))))
    out = set()
    for lang, counts in found.items():
        total = sum(n for p, n in counts.items() if len(p) == 1)
        frequent = {p: n for p, n in counts.items() if len(p) > 1 and n >= least}
        inner = {p[i:j] for p, n in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and n >= counts[p[i:j]]}
        ranked = []
        for p in frequent.keys() - inner:
            score, k = min((1000 * counts[p] * total // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -counts[p], " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return out


def test_pairs_in_tiles_equal_plain_counting(monkeypatch):
    monkeypatch.setattr(phrases, "SIDE", 8)
    monkeypatch.setattr(phrases, "TILES", 4)
    monkeypatch.setattr(phrases, "DENSE", 20)
    rng = np.random.default_rng(1)
    a, b = rng.geometric(0.08, (2, 5000)) - 1
    x, y, n = count_pairs(a, b)
    assert Counter(dict(zip(zip(x.tolist(), y.tolist()), n.tolist()))) == Counter(zip(a.tolist(), b.tolist()))
    assert len(count_pairs(a[:0], b[:0])[0]) == 0


def test_collocations_equal_plain_counting(spark, monkeypatch):
    rng = random.Random(3)
    words = ["New", "york", "É", "é", "the", "a-b", "of", "x"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", " ", ". ", "\n", "\r\n"]) for _ in range(n))
    rows = [(rng.choice(["en", "fr", None]), text(rng.randrange(60))) for _ in range(150)]
    rows += [("en", None), ("en", ""), ("de", "..."), ("en", "New york " * 3000), ("und", "the the the")] + rows[:5]
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, block int")
    assert {tuple(r) for r in collocations(df, least=6, top=40).collect()} == plain_collocations(rows, 6, 40)
    assert collocations(df.limit(0)).count() == 0
