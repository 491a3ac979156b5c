"""Find passages of benchmark items in documents with a Wu-Manber search over words.

Test strings are windows of consecutive words of an item.  A table of word
pairs tells how far ahead the next window could end at the earliest; pairs in
no window let the search skip a whole stretch.  Where a window may end, its
last pair selects a bucket of test strings, and these are compared word by
word.  The search runs on whole batches of documents at once.  A benchmark too
large for one task is searched in parts, whose findings are merged.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsreduce.llm.text_batches import map_texts, sealed
from tsreduce.llm.words import NOT_ALPHANUMERIC, mix, word_codes
from tsreduce.operators.joins import materialize

TABLE_BITS = 18
WINDOW = 10
#: Benchmark text that is searched for at once; larger benchmarks take several searches.
MOST_BENCHMARK_BYTES = 64 << 20

FIELDS = "n_words long, n_hit long, n_items long, items_sha256 string"


def _blocks(codes: np.ndarray, size: int) -> np.ndarray:
    """A code for the last ``size`` (1 or 2) words up to each position from ``size`` - 1 on."""
    return codes if size == 1 else mix(codes[:-1] * np.uint64(3) + codes[1:])


class Patterns(NamedTuple):
    """Test strings of one length, sorted by the code of their last word pair."""
    words: np.ndarray   # one row of word codes for each distinct window
    ends: np.ndarray    # code of the last pair of each
    shift: np.ndarray   # by hashed pair: words to the earliest possible end of a window
    items: np.ndarray   # (window, item) pairs, sorted by window

    @classmethod
    def build(cls, windows: np.ndarray, items: np.ndarray) -> Patterns:
        length = windows.shape[1]
        words, which = np.unique(windows, axis=0, return_inverse=True)
        size = min(2, length)
        pairs = np.stack([_blocks(w, size) for w in words])
        order = np.argsort(pairs[:, -1], kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        shift = np.full(2**TABLE_BITS, length - size + 1, dtype=np.int64)
        slots = (pairs >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        for ahead in range(pairs.shape[1]):
            at = slots[:, -1 - ahead]
            shift[at] = np.minimum(shift[at], ahead)
        owned = np.unique(np.column_stack([place[which.ravel()], items]), axis=0)
        return cls(words[order], pairs[order, -1], shift, owned)

    def search(self, codes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and window number of every occurrence within one text."""
        length = self.words.shape[1]
        size = min(2, length)
        stride = length - size + 1
        none = np.empty(0, np.int64)
        if len(codes) < length:
            return none, none
        pairs = _blocks(codes, size)
        slots = (pairs >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        # Each window holds exactly one of these pairs, so a pair that is in no window rules
        # out every window over it.
        probe = np.arange(length - size, len(pairs) + stride - 1, stride)
        probe[-1] = min(probe[-1], len(pairs) - 1)
        jump = self.shift[slots[probe]]
        probe, jump = probe[jump < stride], jump[jump < stride]
        ends = (probe[:, None] + np.arange(stride)).ravel()
        ends = np.unique(ends[(np.arange(stride) >= jump[:, None]).ravel()])
        ends = ends[(ends >= length - size) & (ends < len(pairs))]
        ends = ends[self.shift[slots[ends]] == 0]
        # Buckets: all test strings with the same last pair.
        low = np.searchsorted(self.ends, pairs[ends], side="left")
        n = np.searchsorted(self.ends, pairs[ends], side="right") - low
        at = np.repeat(ends, n)
        window = np.arange(n.sum()) - np.repeat(n.cumsum() - n, n) + np.repeat(low, n)
        first = at + size - length
        ok = text[first] == text[first + length - 1]
        for k in range(length):
            ok &= codes[first + k] == self.words[window, k]
        return first[ok], window[ok]


def build_patterns(items: list[tuple[str, str]], window: int = WINDOW) -> tuple[list[Patterns], list[str]]:
    """Test strings of the (id, text) ``items`` by length, and the distinct ids they refer to."""
    ids = sorted({i for i, _ in items})
    number = {i: n for n, i in enumerate(ids)}
    found: dict[int, tuple[list, list]] = {}
    if items:
        codes, bounds = word_codes(pa.array([t for _, t in items]), NOT_ALPHANUMERIC)
        for (i, _), start, stop in zip(items, bounds[:-1], bounds[1:]):
            if stop > start:
                length = min(window, stop - start)
                cut = np.lib.stride_tricks.sliding_window_view(codes[start:stop], length)
                windows, owners = found.setdefault(int(length), ([], []))
                windows.append(cut)
                owners.append(np.full(len(cut), number[i]))
    return [Patterns.build(np.concatenate(w), np.concatenate(o)) for w, o in found.values()], ids


def _occurrences(texts: pa.Array, patterns: list[Patterns]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word bounds of each text, whether each word is hit, and the distinct (text, item) pairs."""
    codes, bounds = word_codes(texts, NOT_ALPHANUMERIC)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    cover = np.zeros(len(codes) + 1, dtype=np.int64)
    pairs = [np.empty((0, 2), np.int64)]
    for p in patterns:
        first, window = p.search(codes, text)
        np.add.at(cover, first, 1)
        np.add.at(cover, first + p.words.shape[1], -1)
        owner = text[first]
        low = np.searchsorted(p.items[:, 0], window, side="left")
        n = np.searchsorted(p.items[:, 0], window, side="right") - low
        which = np.arange(n.sum()) - np.repeat(n.cumsum() - n, n) + np.repeat(low, n)
        pairs.append(np.unique(np.column_stack([np.repeat(owner, n), p.items[which, 1]]), axis=0))
    return bounds, np.cumsum(cover[:-1]) > 0, np.unique(np.concatenate(pairs), axis=0)


def search_texts(texts: pa.Array, patterns: list[Patterns], ids: list[str]) -> dict:
    """The values of ``FIELDS`` for each text."""
    bounds, covered, pairs = _occurrences(texts, patterns)
    hit = np.concatenate([[0], np.cumsum(covered)])
    cuts = np.searchsorted(pairs[:, 0], np.arange(len(texts) + 1))
    digests = [hashlib.sha256(",".join(ids[i] for i in pairs[a:b, 1]).encode()).hexdigest()
               for a, b in zip(cuts[:-1], cuts[1:])]
    return {"n_words": np.diff(bounds), "n_hit": hit[bounds[1:]] - hit[bounds[:-1]],
            "n_items": np.diff(cuts), "items_sha256": digests}


def _list_hits(texts: pa.Array, patterns: list[Patterns], ids: list[str]) -> dict:
    """Positions of the words hit in each text, and the ids of the items found."""
    bounds, covered, pairs = _occurrences(texts, patterns)
    cuts = np.searchsorted(pairs[:, 0], np.arange(len(texts) + 1))
    return {"words": pa.array([np.flatnonzero(covered[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.list_(pa.int64())),
            "items": pa.array([[ids[i] for i in pairs[a:b, 1]] for a, b in zip(cuts[:-1], cuts[1:])],
                              pa.list_(pa.string()))}


def _search(docs: DataFrame, benchmark: DataFrame, window: int, text_col: str,
            keep: list[str]) -> DataFrame:
    test = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"),
                            F.coalesce("text", F.lit("")).alias("text"))
    size = test.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def search(rows: DataFrame, part: DataFrame, columns: list[str], fields: str, describe) -> DataFrame:
        items = [(r.id, r.text) for r in part.distinct().collect()]

        def work():
            patterns, ids = build_patterns(items, window)
            return lambda texts: describe(texts, patterns, ids)
        return map_texts(rows, text_col, columns, fields, work)

    if size <= MOST_BENCHMARK_BYTES:
        return search(docs, test, keep, FIELDS, search_texts)
    # Twice as many parts as needed, as items are dealt out by a hash.
    parts = -(-2 * size // MOST_BENCHMARK_BYTES)
    rows = materialize(docs.withColumn("found_row", F.monotonically_increasing_id()))
    test = materialize(test.withColumn("part", F.pmod(F.xxhash64("id", "text"), F.lit(parts))))
    hits = [materialize(search(rows, test.where(F.col("part") == i).select("id", "text"), ["found_row"],
                               "words array<long>, items array<string>", _list_hits).where(F.size("items") > 0))
            for i in range(parts)]
    merged = reduce(DataFrame.unionByName, hits).groupBy("found_row").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("words")))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    counted = map_texts(rows, text_col, [*keep, "found_row"], "n_words long",
                        lambda: lambda texts: {"n_words": np.diff(word_codes(texts, NOT_ALPHANUMERIC)[1])})
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(merged, "found_row", "left").select(
        *keep, "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: which of its words lie in benchmark passages.

    Words are runs of digits, letters a-z in either case, and characters beyond
    ASCII.  An item's test strings are all its runs of ``window`` words, or the
    whole item if it is shorter.  Returns doc_id, n_words, n_hit (words inside
    any occurrence), n_items, items_sha256 (of the sorted, comma-joined ids of
    the items found) and contaminated.  Null texts have no words; items without
    words match nothing; an item without an id counts under an empty one.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return (_search(rows, benchmark, window, "text", ["doc_id"])
            .withColumn("contaminated", F.col("n_hit") > 0))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                      text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no test string, with their own columns."""
    inner, own = sealed(docs)
    found = _search(inner, benchmark, window, inner.columns[docs.columns.index(text_col)], inner.columns)
    return own(found.where("n_hit = 0"))
