import random
import re
from collections import Counter
from zlib import crc32

from spantrail.llm.spelling import group_variants, near_words, word_counts


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def some_words():
    rng = random.Random(4)
    words = {"".join(rng.choice("abcé") for _ in range(rng.choice([7, 8, 8, 9]))) for _ in range(500)} | {"z" * 400, "z" * 401, "àÀabcdÿ×", "éÀabcdÿ×"}
    return {w: rng.choice([2, 3, 40, 500, 7000]) for w in sorted(words)}


def test_variants_equal_comparing_all_words(spark):
    n = some_words()
    near = {a: [b for b in n if one_edit(a, b)] for a in n}
    best = {a: min(bs, key=lambda b: (-n[b], b)) for a, bs in near.items() if bs}
    form = {a: b for a, b in best.items() if n[b] >= 10 * n[a]}

    def root(w):
        return root(form[w]) if w in form else w

    df = spark.createDataFrame(list(n.items()), "word string, n long")
    got = {r.word: r for r in group_variants(df).collect()}
    assert got.keys() == n.keys() and any(root(w) != form.get(w, w) for w in n)
    for w in n:
        assert (got[w].n, got[w].n_near, got[w].form, got[w].form_n, got[w].root) == (n[w], len(near[w]), form.get(w), n.get(form.get(w)), root(w))
    dealt = {r.word: r.n_near for r in near_words(df, sample=200, cell_words=20).collect()}    # over many small cells
    assert dealt == {w: len(x) for w, x in near.items() if x}
    assert group_variants(df.limit(0)).count() == 0


def test_counted_words(spark):
    texts = [(i, f"Straße ÉCOLES écoles{i} naïveté-Abcdefg abcdefgh " * 2) for i in range(300)] + [(None, "Abcdefgh"), (5, None), (6, ""), (5, "Abcdefgh")]
    want = Counter()
    for i, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{'' if i is None else i}:{run}".encode())
            want[run if h % 31 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    df = spark.createDataFrame(texts, "doc_id long, text string")
    assert {r.word: r.n for r in word_counts(df).collect()} == {w: n for w, n in want.items() if len(w) > 6}
