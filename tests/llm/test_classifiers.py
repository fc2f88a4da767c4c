import numpy as np

from spantrail.llm.language import ByteNetwork, as_bytes, identify_languages
from spantrail.llm.quality import classify_quality, isotonic


def test_backpropagation_equals_differences():
    network = ByteNetwork(["x", "y"])
    network.p = {k: v.astype(float) for k, v in network.p.items()}
    data = (*as_bytes([b"hello", b"a", b"xyz"]), np.array([0, 1, 1]))
    _, slopes = network.gradients(*data)
    for name, values in network.p.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), values.shape)
        values[at] += 1e-3
        high = network.gradients(*data)[0]
        values[at] -= 2e-3
        low = network.gradients(*data)[0]
        values[at] += 1e-3
        assert abs((high - low) / 2e-3 - slopes[name][at]) < 1e-3


def test_isotonic_pools_neighbours_out_of_order():
    assert isotonic(np.array([0.0, 0.6, 0.2, 1.0]), np.array([1, 1, 3, 1])).round(6).tolist() == [0.0, 0.3, 0.3, 1.0]


def test_classifiers_on_held_out_rows(spark):
    # Made-up texts in two invented languages, half of them junk.
    rng, rows = np.random.default_rng(0), []
    for i in range(400):
        words = rng.choice(["lala", "molo", "nalo"] if i % 2 else ["krst", "grzt", "trsk"], 30)
        rows.append((i, " ".join(w.upper() + "!!" if i % 4 > 1 else w for w in words), "ab"[i % 2]))
    df = spark.createDataFrame([*rows, (900, None, "a"), (901, "12 34", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(df).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows if found[i].held_out]) > 0.95
    assert found[900].lang_pred == found[901].lang_pred == "und"
    labels = spark.createDataFrame([(i, int(i % 4 <= 1)) for i, _, _ in rows] + [(5000, 1)], "doc_id long, quality int")
    scored = {r.doc_id: r for r in classify_quality(df, labels).collect()}
    assert len(scored) == 402 and np.mean([scored[i].predicted == (i % 4 <= 1) for i, _, _ in rows if scored[i].held_out]) > 0.95
    assert {r.score for r in classify_quality(df, labels.limit(0)).collect()} == {0.5}
    assert identify_languages(df.limit(0)).count() == 0
