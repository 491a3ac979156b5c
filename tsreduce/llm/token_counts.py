"""Count the tokens of every text exactly as a byte-level BPE tokenizer gives them.

Texts up to ``chunk_chars`` characters are encoded in one go.  A longer text
is encoded in overlapping chunks, so memory stays bounded by the chunk.  Two
neighbouring chunks are joined at a position inside their overlap where both
of them begin a new piece of the tokenizer's own split of the text.  That cut
is stable: the split runs from left to right and remembers nothing, so from a
shared piece start on both chunks go the same way; and pieces that end well
before the end of the left chunk can't depend on what follows it.  Where an
overlap holds no such position (one enormous word, say) it is doubled.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsreduce.llm.text_batches import map_texts

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 500
#: Characters before a chunk's end that are never cut at: longer than any special string.
MARGIN_CHARS = 64


def piece_starts(encoding) -> dict[int, int]:
    """Character offset to token index, for every token that begins a piece."""
    out, last = {}, object()
    for i, (word, (start, _)) in enumerate(zip(encoding.word_ids, encoding.offsets)):
        if word is None or word != last:
            out.setdefault(start, i)
        last = word
    return out


def count_long(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Number of tokens of one long text, from overlapping chunks of it."""
    total, begin = 0, 0
    end = min(len(text), chunk)
    left = tokenizer.encode(text[:end], add_special_tokens=False)
    first = 0  # token of `left` that the count goes on from
    while end < len(text):
        width = overlap
        starts = piece_starts(left)
        while True:
            # A wider overlap than the chunk goes back to the chunk's own start.
            at = max(begin, end - width)
            stop = min(len(text), end + chunk)
            right = tokenizer.encode(text[at:stop], add_special_tokens=False)
            own = piece_starts(right)
            # The very start of the right chunk is a piece start by force, not by the split.
            common = [p for p in own if at + p < end - MARGIN_CHARS and at + p - begin in starts
                      and (p > MARGIN_CHARS or at == begin)
                      and starts[at + p - begin] >= first]
            if common:
                cut = max(common)
                break
            width *= 2
        total += starts[at + cut - begin] - first
        begin, end, left, first = at, stop, right, own[cut]
    return total + len(left.ids) - first


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None, max_tokens: int = 512,
                 id_col: str = "doc_id", text_col: str = "text",
                 chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """One row for each row of ``docs``: its id, n_bytes, n_tokens and over_limit.

    The tokenizer file (by default byte_bpe_50k.json in the folder TOKENIZER_DIR)
    is read once where the job is planned and sent to the tasks; its size does
    not depend on the data.  A null text counts as empty: 0 bytes, 0 tokens.
    Repeated rows and null ids are kept; other columns are ignored.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        definition = f.read()

    def work():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def count(texts: pa.Array) -> dict:
            lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
            counts = np.zeros(len(texts), dtype=np.int64)
            short = np.flatnonzero(lengths <= chunk_chars)
            for part in np.array_split(short, len(short) // 64 + 1):
                found = tokenizer.encode_batch_fast(texts.take(pa.array(part)).to_pylist(),
                                                    add_special_tokens=False)
                counts[part] = [len(e) for e in found]
            for i in np.flatnonzero(lengths > chunk_chars):
                counts[i] = count_long(tokenizer, texts[int(i)].as_py(), chunk_chars)
            return {"n_tokens": counts,
                    "n_bytes": pc.binary_length(texts).cast(pa.int64())}
        return count

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return (map_texts(rows, "text", ["doc_id"], "n_bytes long, n_tokens long", work)
            .withColumn("over_limit", F.col("n_tokens") > max_tokens))
