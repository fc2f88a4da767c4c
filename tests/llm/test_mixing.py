import pytest

from spantrail.llm.mixing import mix_documents, mix_pieces, source_targets

DOCS = [(i, "abc"[min(i % 7, 2)], i % 90) for i in range(2000)] + [(2001, None, 300), (2002, None, 0), (2002, None, 0)]


def test_targets_share_out_by_weight_up_to_twice_the_size(spark):
    rows = {r.source: r for r in source_targets(spark.createDataFrame(DOCS, "doc_id long, source string, size long")).collect()}
    assert sum(r.target for r in rows.values()) == pytest.approx(1.5 * sum(d[2] for d in DOCS))
    assert all(r.target <= 2 * r.source_size + 1e-6 for r in rows.values())
    levels = [rows[s].target / w for w, s in zip((3, 1, 2, 3), ("a", "b", "c", None)) if rows[s].target < 2 * rows[s].source_size - 1e-6]
    assert max(levels) == pytest.approx(min(levels))


def plain_mix(docs, targets, block):
    """Words taken of each source, from the schedule point by point."""
    order = sorted((s for s in targets if targets[s].target >= 1), key=lambda s: (s is None, s or ""))
    total = sum(targets[s].target for s in order)
    slots = dict.fromkeys(order, 0)
    for i in range(round(total / block)):
        point, low = i * 0.6180339887498949 % 1 * total, 0.0
        for s in order:
            low += targets[s].target
            if point < low:
                slots[s] += 1
                break
    return {s: min(max(n, 1) * block, 2 * targets[s].source_size) for s, n in slots.items()}


def test_the_schedule_decides_what_is_taken(spark):
    df = spark.createDataFrame(DOCS, "doc_id long, source string, size long")
    targets = {r.source: r for r in source_targets(df).collect()}
    for block in (50, 3000):
        taken, by_source, places = {}, {}, set()
        for r in mix_pieces(df, block_words=block).collect():
            taken[r.row] = (taken.get(r.row, (0, 0))[0] + r.words, r.size)
            by_source[r.source] = by_source.get(r.source, 0) + r.words
            assert (r.position is None) == (r.words == 0) and 0 <= (r.offset or 0) < block
            places |= {(r.position, r.offset)} if r.words else set()
        assert len(taken) == len(DOCS) and all(words <= 2 * size for words, size in taken.values())
        assert by_source == plain_mix(DOCS, targets, block)
        assert len(places) >= len([1 for words, _ in taken.values() if words])
        if block == 50:
            assert all(abs(by_source[s] - r.target) <= 3 * block for s, r in targets.items())


def test_whole_documents_and_empty_table(spark):
    rows = [(1, "a b c", "s", 1, 5), (2, None, None, 2, 5), (3, "d", "t", 3, 5), (3, "d", "t", 3, 5), (None, "e f", "t", 4, 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, _copies int, position int")
    mixed = mix_documents(df)
    assert mixed.columns == df.columns and {r.doc_id for r in mixed.collect()} <= {1, 3, None}
    assert mix_documents(df.limit(0)).count() == 0
