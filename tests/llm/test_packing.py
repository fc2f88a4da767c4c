import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spantrail.llm.packing import WordTokenizer, first_fit, pack_documents, read_ranks

FOLDER = os.environ["TOKENIZER_DIR"]
PLAIN = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
BY_WORD = WordTokenizer(read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken")))


def plain_ids(text):
    return PLAIN.encode(text, add_special_tokens=False).ids


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from([" ", " ", "\n", "\t", "\r", " ", "a", "Foo", "it's", "12", "..", "é", "<|endoftext|>", "日本"]),
                max_size=14).map("".join))
def test_word_by_word_equals_whole_text(text):
    assert np.frombuffer(BY_WORD([text])[0], np.uint32).tolist() == plain_ids(text)


@given(st.lists(st.integers(1, 20), max_size=60))
def test_first_fit_takes_the_first_bin_with_room(lengths):
    bins, free = [], []
    for length in lengths:
        at = next((i for i, room in enumerate(free) if room >= length), len(free))
        if at == len(free):
            free.append(20)
        free[at] -= length
        bins.append(at)
    assert first_fit(lengths, 20) == bins


def test_pieces_cover_documents_and_fill_sequences(spark):
    texts = {1: None, 2: "", 3: "one two", 4: "word " * 5000, 5: "one two", 6: "x" * 9000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = pack_documents(docs).collect()
    for doc_id, text in texts.items():
        ids = [*plain_ids(text or ""), 1]
        mine = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert [r.start for r in mine] == list(range(0, len(ids), 2048))
        for r in mine:
            part = np.array(ids[r.start:r.start + r.length], "<u4").tobytes()
            assert (r.ids_crc32, r.doc_tokens) == (zlib.crc32(part), len(ids))
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 2048


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


