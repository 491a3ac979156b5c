"""Score whole texts with a recurrent language model trained on the corpus itself.

Word counts cover every training text.  The network is trained on every
training text too: each task starts from the same weights and passes over its
own texts, and the results are averaged by the number of words.

The network has a fixed number of places, so its size does not depend on the
texts.  Frequent words have places of their own.  Rarer ones share the other
places by hash, and divide the chance of a place by their counts.  Counts of very
rare words are joined to the texts, so no task needs the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsreduce.llm import gated_network as network
from tsreduce.llm.labelled import in_fold
from tsreduce.llm.text_batches import map_texts, pieces
from tsreduce.llm.words import sums_by_text, word_codes
from tsreduce.operators.joins import materialize

FOLDS, HELD_OUT = 7, 2
#: Places of the network that rarer words share; all others belong to one frequent word each.
SHARED = 1024
OWN = network.WORDS - SHARED
#: Words whose counts are sent to every task.
SENT_WORDS = 1 << 18
BATCH_BYTES = 8 << 20
#: Text cut into words at once, so that the arrays about its letters stay in the cache of one core.
NEAR_BYTES = 1 << 18
END = np.uint64(0x454E44)
LAST = np.uint64(2**64 - 1)
#: Leading bits of a code by which it is looked up.
LEADING_BITS = 18


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the words of all texts, with an end after each text, and where each text begins and the last ends."""
    found, ends = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
    for a, b in pieces(texts, NEAR_BYTES):
        codes, bounds = word_codes(texts.slice(a, b - a))
        found.append(np.insert(codes, bounds[1:], END))
        ends.append(ends[-1][-1] + bounds[1:] + np.arange(1, len(bounds)))
    return np.concatenate(found), np.concatenate(ends)


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all rows of ``texts``; each batch is summed up before the shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, n = np.unique(tokens(pc.fill_null(batch.column(0), ""))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])
    return texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame) -> DataFrame:
    """The rows of ``counts`` above the lowest count that leaves at most ``SENT_WORDS`` of them."""
    level = F.floor(F.log2("n") * 16).cast("int")
    room, lowest = SENT_WORDS, 1 << 30
    for r in sorted(counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).collect(), reverse=True):
        if (room := room - r.words) < 0:
            break
        lowest = r.level
    return counts.where(level >= lowest)


class Vocabulary:
    """The most frequent words with their counts, looked up by code."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        rank = np.argsort(words)
        self.words, self.counts, self.rank = np.append(words[rank], LAST), np.append(counts[rank], 0), np.append(rank, OWN)
        # Codes are spread evenly, so their leading bits say nearly where each stands.
        self.first = np.searchsorted(self.words, np.arange(1 << LEADING_BITS, dtype=np.uint64) << np.uint64(64 - LEADING_BITS))

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in the network and count of each code; a count of 0 means not among these words."""
        at = self.first[codes >> np.uint64(64 - LEADING_BITS)]
        while (behind := self.words[at] < codes).any():
            at += behind
        known = (self.words[at] == codes) & (self.counts[at] > 0)
        shared = OWN + (codes & np.uint64(SHARED - 1)).astype(np.int64)
        return np.where(known & (self.rank[at] < OWN), self.rank[at], shared), np.where(known, self.counts[at], 0)


def train_network(texts: DataFrame, vocabulary: Vocabulary, start: network.Weights) -> network.Weights:
    """Weights averaged over passes that each start from ``start``; together they see all ``texts``."""
    size, width = sum(v.size for v in start.values()), network.STATES
    columns = [f"v{i}" for i in range(width)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read() -> Iterator[network.Texts]:
            for batch in batches:
                column = pc.fill_null(batch.column(0), "")
                for a, b in pieces(column, BATCH_BYTES):
                    codes, bounds = tokens(column.slice(a, b - a))
                    yield network.Texts(vocabulary.find(codes)[0], bounds)
        w = {k: v.copy() for k, v in start.items()}
        if n := network.train(w, read()):
            flat = np.zeros(-(-size // width) * width)
            flat[:size] = np.concatenate([v.ravel() for v in w.values()])
            values = flat.reshape(-1, width) * n
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(np.full(len(values), n)),
                                              *map(pa.array, values.T)], names=["at", "n", *columns])

    found = (texts.mapInArrow(run, ", ".join(["at long", "n long", *(f"{c} double" for c in columns)]))
             .groupBy("at").agg(*((F.sum(c) / F.sum("n")).cast("float").alias(c) for c in columns)).toPandas())
    if found.empty:
        return start
    flat = found.sort_values("at")[columns].to_numpy().ravel()[:size]
    cuts = np.cumsum([v.size for v in start.values()])[:-1]
    return {k: part.reshape(v.shape) for (k, v), part in zip(start.items(), np.split(flat, cuts))}


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``, repeated ones too, with log10-probabilities of its whole text.

    Returns doc_id, held_out (not learnt from), n_tokens (words, lower-cased, and
    one end), n_known (tokens that occur in training texts), train_tokens,
    base_score (from add-one word frequencies) and score (from the network).  A
    null text counts as empty: an end alone.  Rows without an id are learnt from.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       in_fold(F.col(id_col), FOLDS, HELD_OUT).alias("held_out"))
    training = rows.where("not held_out").select("text")
    counts = materialize(count_words(training))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = _frequent(counts).toPandas().sort_values(["n", "word"], ascending=[False, True])
    words, n = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    if not len(words):  # nothing to learn from: every word is unknown
        words, n = np.array([END]), np.array([0])
    vocabulary = Vocabulary(words, n)
    # Add-one mass of each place; in a shared one, all unknown words together count as one more.
    mass = np.ones(network.WORDS)
    mass[:min(len(n), OWN)] = n[:OWN]
    for r in counts.groupBy(F.col("word").bitwiseAND(F.lit(SHARED - 1)).alias("place")).agg(F.sum(F.col("n") + 1).alias("n")).collect():
        mass[OWN + r.place] += r.n
    np.subtract.at(mass, OWN + (words[:OWN] & np.uint64(SHARED - 1)).astype(np.int64), n[:OWN] + (n[:OWN] > 0))
    share = np.where(np.arange(network.WORDS) < OWN, 0, np.log10(np.maximum(mass, 1)))
    # Only words with places of their own matter to the network.
    weights = train_network(training, Vocabulary(words[:OWN], n[:OWN]), network.start_weights(mass))

    def work():
        def score(texts: pa.Array) -> dict:
            codes, bounds = tokens(texts)
            place, count = vocabulary.find(codes)
            logs, unsent = np.log10(count + 1.0), count == 0
            model = network.score(weights, network.Texts(place, bounds)) / np.log(10)
            model += np.where(place < OWN, 0, logs - share[place])
            n_unsent = np.append(0, np.cumsum(unsent))[bounds]
            return {"n_tokens": np.diff(bounds), "known": np.diff(bounds) - np.diff(n_unsent),
                    "logs": sums_by_text(logs, bounds), "model": sums_by_text(model, bounds),
                    "rest": pa.ListArray.from_arrays(pa.array(n_unsent, pa.int32()), pa.array(codes[unsent].view(np.int64)))}
        return score

    fields = "n_tokens long, known long, logs double, model double, rest array<long>"
    scored = materialize(map_texts(rows, "text", ["doc_id", "held_out"], fields, work, BATCH_BYTES)
                         .withColumn("row", F.monotonically_increasing_id()))
    # Words beyond those sent to the tasks: their counts come by a join.
    more = (scored.select("row", F.explode("rest").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs")))
    extra = F.coalesce("more_logs", F.lit(0.0))
    return scored.join(more, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + extra - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        (F.col("model") + extra).alias("score"))
