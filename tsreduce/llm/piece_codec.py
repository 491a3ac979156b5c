"""Encode texts with a SentencePiece model, and decode ids back to text.

The library writes every space as a marker and puts one more before the text.
Where no piece of the model holds a marker behind another character, nothing
can be merged across the start of a marked word (one or more markers and what
follows up to the next), so marked words are segmented on their own.  Most
words of a corpus repeat: every task keeps a table of the distinct marked
words it has met and their ids, asks the library for new ones only, and joins
the ids of a text together by the position of its words.  The table starts
anew when it outgrows its bound, so memory depends neither on the vocabulary
nor on the length of the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tsreduce.llm.text_batches import map_texts

MARKER = "▁"
#: Characters of distinct words that a task keeps before it starts its table anew.
TABLE_CHARS = 1 << 23
#: Words that it keeps at most: short ones cost more than their letters.
TABLE_WORDS = 1 << 20
#: Ids decoded at once; a longer text is still decoded whole.
PIECE_IDS = 1 << 19


def read_model(model_file: str | None) -> bytes:
    """The model's bytes, by default of piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as f:
        return f.read()


def open_model(model: bytes):
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_proto=model)


def words_stand_alone(processor) -> bool:
    """Whether segmenting marked words one by one gives what segmenting the whole text gives.

    That takes a model without pieces that hold a marker behind another
    character, and one that takes texts as they are: white space isn't
    stripped or folded, and one marker is put first.
    """
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    return (not any(MARKER in p.lstrip(MARKER) for p in pieces)
            and processor.piece_to_id(MARKER) != processor.unk_id()
            and processor.normalize("  ﬁ é  ") == f"{MARKER * 3}ﬁ{MARKER}é{MARKER * 2}")


class WordTable:
    """The ids of every distinct marked word met so far, in one flat array."""

    def __init__(self, processor, max_chars: int = TABLE_CHARS, max_words: int = TABLE_WORDS):
        self.processor, self.max_chars, self.max_words = processor, max_chars, max_words
        self._clear()

    def _clear(self) -> None:
        # A marker with nothing behind it, at the end of a text, is the one word that the
        # library can't be asked for: it gives an empty text no marker.
        self.number = {"": 0}
        self.chars = 0
        self.ids = np.array([self.processor.piece_to_id(MARKER)], dtype=np.int32)
        self.ends = np.array([0, 1], dtype=np.int64)  # word w has ids[ends[w]:ends[w + 1]]

    def learn(self, words: list[str]) -> None:
        """Segment the words that the table doesn't hold yet."""
        if self.chars > self.max_chars or len(self.number) > self.max_words:
            self._clear()
        new = list(set(words).difference(self.number))
        if not new:
            return
        found = self.processor.encode(new, num_threads=1)
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        self.chars += sum(map(len, new))
        self.ids = np.concatenate([self.ids, *(np.array(f, dtype=np.int32) for f in found)])
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(f) for f in found]))

    def encode(self, texts: list[str], last: list[int]) -> pa.ListArray:
        """Ids of every text, each followed by the ids in ``last``."""
        # The first marker of a word is the one that the library adds, so it is left out.
        split = [t.replace(MARKER, " ").split(" ") if t else [] for t in texts]
        words = []
        counts = np.zeros(len(texts), dtype=np.int64)
        for i, parts in enumerate(split):
            if "" in parts:
                parts = join_markers(parts)
            words += parts
            counts[i] = len(parts)
        self.learn(words)
        at = np.fromiter(map(self.number.__getitem__, words), dtype=np.int64, count=len(words))
        starts, sizes = self.ends[at], self.ends[at + 1] - self.ends[at]
        done = np.cumsum(sizes)
        flat = self.ids[np.repeat(starts - (done - sizes), sizes) + np.arange(done[-1] if len(done) else 0)]
        text_ends = np.append(0, done)[np.append(0, np.cumsum(counts))]
        flat = np.insert(flat, np.repeat(text_ends[1:], len(last)), np.tile(last, len(texts)).astype(np.int32))
        offsets = text_ends + len(last) * np.arange(len(texts) + 1)
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(flat))


def join_markers(parts: list[str]) -> list[str]:
    """Give every run of empty parts, as spaces, to the part that follows it."""
    out, spaces = [], 0
    for part in parts[:-1]:
        if part:
            out.append(" " * spaces + part)
            spaces = 0
        else:
            spaces += 1
    return [*out, " " * spaces + parts[-1]]


def encode_texts(docs: DataFrame, model_file: str | None = None, end_id: bool = True,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: doc_id and ids, as the library encodes the whole text.

    ``end_id`` puts the model's end id behind every text.  The model file is
    read once where the job is planned and sent to the tasks; its size doesn't
    depend on the data.  A null text counts as empty.  Repeated rows and null
    ids are kept; other columns are ignored.
    """
    model = read_model(model_file)

    def work():
        processor = open_model(model)
        last = [processor.eos_id()] if end_id else []
        if words_stand_alone(processor):
            table = WordTable(processor)
            return lambda texts: {"ids": table.encode(texts.to_pylist(), last)}
        return lambda texts: {"ids": pa.array([ids + last for ids in processor.encode(texts.to_pylist(), num_threads=1)],
                                              pa.list_(pa.int32()))}

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return map_texts(rows, "text", ["doc_id"], "ids array<int>", work)


def decode_ids(encoded: DataFrame, model_file: str | None = None, ids_col: str = "ids",
               decoded_col: str = "decoded") -> DataFrame:
    """``encoded`` with one more column: the text that the library decodes from the ids.

    Ids without a text of their own, such as the end id, leave no trace.  Null
    ids give an empty text.
    """
    model = read_model(model_file)
    at = encoded.columns.index(ids_col)
    schema = T.StructType([*encoded.schema.fields, T.StructField(decoded_col, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = open_model(model)
        for batch in batches:
            column = batch.column(at)
            ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            start = 0
            while start < len(batch):
                done = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, done + PIECE_IDS, side="right")))
                ids = [row or [] for row in column.slice(start, stop - start).to_pylist()]
                texts = pa.array(processor.decode(ids, num_threads=1), pa.string())
                yield pa.RecordBatch.from_arrays([*batch.slice(start, stop - start).columns, texts], names=schema.names)
                start = stop

    return encoded.mapInArrow(run, schema)
