import random

from spantrail.llm.line_rules import clean_documents, judge_documents, repeated_words, text_counts


def test_repeated_words_equal_comparing_all_windows():
    rng = random.Random(1)
    for _ in range(200):
        words = [rng.choice("ab") for _ in range(rng.randrange(0, 40))]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        want = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        assert repeated_words(words) == len(want)


def test_counts_of_a_text():
    got = text_counts("Één a#b\r\n\n  |\na b\n|\n a b\na b")
    assert [got[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines")] == [10, 14, 3, 1]


def pages():
    """Made-up pages of two hosts: one host ends each page with the same notice, one text is copied often."""
    rng = random.Random(2)
    letters = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(9)) for _ in range(n))
    notice = "All rights are reserved by the owners of this page"
    rows = [(i, letters(40) + "\n" + notice.upper() + f" {i}", "a", "x") for i in range(30)]
    rows += [(100 + i, letters(9) + "\n" + notice + " 7", "a", None) for i in range(3)]
    copied = letters(30)
    rows += [(200 + i, copied, "a", "x") for i in range(40)]
    rows += [(300, letters(30) + "\n" + notice, "b", "x"), (301, None, "a", "x"), (302, "", None, "x"), (303, "few words", None, "x"),
             (None, letters(30), None, "x"), (304, "word " * 50_000, "b", "x")]
    return rows


def test_lines_that_a_host_repeats_are_removed(spark):
    df = spark.createDataFrame(pages() + pages()[:1], "doc_id long, text string, source string, _host string")
    rows = judge_documents(df).collect()
    assert len(rows) == len(pages()) + 1
    got = {r.doc_id: r for r in rows}
    assert all(got[i].kept and got[i].n_removed_words == 11 for i in range(30))
    assert not any(got[100 + i].kept or got[100 + i].base_failed for i in range(3))
    assert all(got[200 + i].kept and not got[200 + i].n_removed_words for i in range(40))
    assert got[300].kept and not got[300].n_removed_words and got[None].kept
    assert all(got[i].base_failed and not got[i].kept for i in (301, 302, 303, 304))
    assert judge_documents(df.limit(0)).count() == 0


def test_cleaned_documents_keep_their_other_lines_and_columns(spark):
    df = spark.createDataFrame(pages(), "doc_id long, text string, source string, _host string")
    clean = {r.doc_id: r for r in clean_documents(df).collect()}
    texts = {r[0]: r[1] for r in pages()}
    assert clean.keys() == {*range(30), *range(200, 240), 300, None}
    assert all(clean[i].text == texts[i].split("\n")[0] and clean[i]["_host"] == "x" for i in range(30))
    assert clean[300].text == texts[300]
