import os
import random

import pytest
from tokenizers import Tokenizer

from tsreduce.llm.token_counts import count_long, count_tokens


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def long_texts():
    rng = random.Random(3)
    parts = ["word", " other", "  ", "\n\n", "\t", "'s", "é", "日本語", "🙂", "<|endoftext|>", "<|endo", "123", "...", " ", "don't"]
    yield "".join(rng.choice(parts) for _ in range(6000))
    yield "x" * 7000
    yield " " * 5000 + "end"
    yield "ab " * 3000 + " " * 3000 + "cd" * 2000
    yield "<|endoftext|>" * 800
    yield "".join(rng.choice(["é", "é", "🙂", " ", " "]) for _ in range(9000))


def test_chunked_counts_equal_whole_counts(tokenizer):
    for text in long_texts():
        whole = len(tokenizer.encode(text, add_special_tokens=False).ids)
        for chunk, overlap in ((1000, 100), (777, 80), (3000, 500)):
            assert count_long(tokenizer, text, chunk, overlap) == whole


def test_rows(spark, tokenizer):
    rows = [(1, "Hello world"), (2, ""), (3, None), (None, "null id"), (1, "Hello world"),
            *((10 + i, t) for i, t in enumerate(long_texts()))]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, n_tokens int")
    found = count_tokens(docs, chunk_chars=2000).collect()
    expected = [(i, len((t or "").encode()), n := len(tokenizer.encode(t or "", add_special_tokens=False).ids), n > 512)
                for i, t in rows]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert count_tokens(docs.limit(0)).collect() == []
