import hashlib

from pyspark.sql import functions as F

from spantrail.llm.fingerprints import add_fingerprint, as_hex, combine, document_fingerprints, likeness


def test_order_does_not_matter_and_paragraphs_add_up(spark):
    rows = [("a b.\nc, d", "c, d\na b.", "a b.", "c, d"), ("x\nx", "x\nx", "x", "x")]
    df = spark.createDataFrame(rows, "whole string, turned string, one string, two string")
    for c in df.columns:
        df = add_fingerprint(df, c, f"f_{c}")
    f = {c: F.col(f"f_{c}") for c in ("whole", "turned", "one", "two")}
    for r in df.select(as_hex(f["whole"]).alias("w"), as_hex(f["turned"]).alias("t"), as_hex(combine(f["one"], f["two"])).alias("both"),
                       as_hex(combine(f["whole"], f["two"], -1)).alias("less"), as_hex(f["one"]).alias("one")).collect():
        assert r.w == r.t == r.both and r.less == r.one


def test_likeness_follows_shared_phrases(spark):
    text = lambda a, b: "\n".join(f"phrase {i}." for i in range(a, b))
    df = spark.createDataFrame([(text(0, 400), text(200, 600), text(900, 1300))], "a string, b string, c string")
    for c in "abc":
        df = add_fingerprint(df, c, f"f{c}")
    half, none, same = df.select(likeness(F.col("fa"), F.col("fb")), likeness(F.col("fa"), F.col("fc")),
                                 likeness(F.col("fa"), F.col("fa"))).first()
    assert abs(half - 0.5) < 0.3 and none < 0.35 and same == 1.0


def test_edited_copies_take_the_next_document(spark, tmp_path):
    texts = {5: "abcdef", 9: None, 2: "xy\nz 𝄞", 7: "q"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in document_fingerprints(spark, str(tmp_path)).collect()}
    ids = sorted(texts)
    assert sorted(rows) == ids
    for i, following in zip(ids, ids[1:] + ids[:1]):
        text, after = texts[i] or "", texts[following] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
