import numpy as np
import xxhash

from spantrail.llm.components import connected_components
from spantrail.llm.simhash import duplicate_groups, near_fingerprints, near_pairs, simhash
from spantrail.llm.vectors import link_vectors


def reachable(nodes, linked):
    label = {n: n for n in nodes}
    for a, b in linked:
        low, high = sorted((label[a], label[b]))
        if low != high:
            label = {n: low if v == high else v for n, v in label.items()}
    return label


def some_prints(n):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2 ** 63, n, dtype=np.uint64)
    flip = lambda: np.uint64(1) << rng.integers(0, 64, n, dtype=np.uint64)
    return np.unique(np.concatenate([base, base ^ flip(), base ^ flip() ^ flip() ^ flip(), base ^ flip() ^ flip() ^ flip() ^ flip()]))


def test_bit_planes_equal_counting_bits():
    prints = some_prints(400)
    apart = np.bitwise_count(prints[:, None] ^ prints)
    for radius in (1, 2, 3, 5):
        found = {p for i, j in near_pairs(prints, radius) for p in zip(i.tolist(), j.tolist())}
        assert found == set(zip(*(x.tolist() for x in np.nonzero(np.triu(apart <= radius, 1)))))


def test_linked_fingerprints_equal_brute_force(spark):
    prints = some_prints(120)
    signed = [int(p) for p in prints.view(np.int64)]
    apart = np.bitwise_count(prints[:, None] ^ prints)
    want = reachable(signed, [(signed[i], signed[j]) for i, j in zip(*np.nonzero(np.triu(apart <= 3, 1)))])
    rows = connected_components(near_fingerprints(spark.createDataFrame([(p,) for p in signed], "bits long"))).collect()
    assert {p: p for p in signed} | {r.node: r.component for r in rows} == want


def test_simhash_counts_bits_of_shingles():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c", b"b c \xc3\x89")]
    assert simhash("A  b\nC É") == hashes[0] & hashes[1]
    assert simhash("One") == xxhash.xxh64_intdigest(b"one", 42)
    assert simhash(" \n") == 0


def test_groups_of_odd_documents(spark):
    rows = [(4, None, 1), (2, "", 2), (7, "same words here", 3), (5, "Same words  here", 4), (9, "another text of words", 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, bits int")
    assert {r.doc_id: r.component_id for r in duplicate_groups(df).collect()} == {4: 2, 2: 2, 7: 5, 5: 5, 9: 9}
    assert duplicate_groups(df.limit(0)).count() == 0


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 16))
    x = np.vstack([base, base[:80] + 0.15 * rng.normal(size=(80, 16)), np.repeat(base[:1], 40, 0), base[1] + 0.1 * rng.normal(size=(60, 16))])
    x = x.astype(np.float32).astype(float)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = reachable(range(len(x)), zip(*(a.tolist() for a in np.nonzero(np.triu(near, 1)))))
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [])]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<float>")
    rows = {r.vec_id: r for r in link_vectors(df, shards=3).collect()}
    assert len(rows) == len(x) + len(odd)
    assert all((rows[i].n_links, rows[i].component_id, rows[i].kept) == (0, i, True) for i, _ in odd)
    assert sum(rows[i].n_links for i in range(len(x))) >= 0.98 * (near.sum() - len(x))
    assert np.mean([rows[i].component_id == label[i] for i in range(len(x))]) > 0.98
