import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tsreduce.llm.piece_codec import (WordTable, decode_ids, encode_texts, open_model, read_model,
                                      words_stand_alone)
from tsreduce.llm.queries import piece_round_trip

PROCESSOR = open_model(read_model(None))
# Made up for the test: white space, markers and special strings in odd places.
PARTS = ["", " ", "  ", "▁", "a", "the", "tion", "\n", "\t", "é", "日本", "🙂", "<s>", "</s>", "\x00", "\ufffd", "x" * 50]
TEXTS = ["", " ", "   ", "a", " a", "a ", "a  ", "a  b", "▁", "▁▁ a▁b", "Hello world.\nNext  line ", "ab" * 5000]


def whole(texts):
    return [ids + [PROCESSOR.eos_id()] for ids in PROCESSOR.encode(texts)]


def test_the_model_allows_words_on_their_own():
    assert words_stand_alone(PROCESSOR)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PARTS)).map("".join), max_size=5), st.sampled_from([1, 1 << 20]))
def test_words_joined_by_position_equal_whole_texts(texts, max_words):
    table = WordTable(PROCESSOR, max_words=max_words)
    for _ in range(2):
        assert table.encode(texts, [PROCESSOR.eos_id()]).to_pylist() == whole(texts)


def test_rows(spark):
    rows = [*enumerate(TEXTS), (None, "null id"), (1, " "), (99, None)]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, ids int")
    coded = decode_ids(encode_texts(docs))
    texts = [t or "" for _, t in rows]
    expected = [(i, ids, text) for (i, _), ids, text in zip(rows, whole(texts), PROCESSOR.decode(whole(texts)))]
    assert sorted(map(str, map(tuple, coded.collect()))) == sorted(map(str, expected))
    assert coded.columns == ["doc_id", "ids", "decoded"]
    assert decode_ids(encode_texts(docs.limit(0))).collect() == []
    plain = encode_texts(docs, end_id=False).where("doc_id = 3").head().ids
    assert plain == PROCESSOR.encode("a")


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_digests(spark, data_root, scale):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/{scale}/documents.parquet").collect()}
    found = piece_round_trip(spark, f"{data_root}/{scale}").collect()
    assert len(found) == len(docs)

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for row in found:
        ids = PROCESSOR.encode(docs[row.doc_id], add_eos=True)
        assert tuple(row)[1:] == (len(ids), sha(" ".join(map(str, ids))), sha(PROCESSOR.decode(ids)))
