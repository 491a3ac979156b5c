"""Toxicity scores from a logistic regression over hashed word n-grams and skip-grams.

The weights are learnt online with FTRL-proximal: every coordinate has its own
learning rate, and the L1 term keeps weights at exactly zero until a feature
has proved itself.  What is left is small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsreduce.llm.labelled import in_fold, labelled_sample
from tsreduce.llm.text_batches import map_texts, pieces
from tsreduce.llm.words import Words, mix, sums_by_text, word_codes

#: Features are hashed to 2**BITS coordinates, which bounds the model.
BITS = 22
FOLDS, HELD_OUT = 3, 1


class Rates(NamedTuple):
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Coordinate and text number of each word, word pair, and pair with one word between."""
    codes, bounds = words
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    found, owner = [codes], [text]
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        pair = codes[:-gap] * np.uint64(2 * gap + 1) + mix(codes[gap:])
        found.append(mix(pair[same]))
        owner.append(text[gap:][same])
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owner)


def learn(examples: Iterator[tuple[np.ndarray, int]], rates: Rates = Rates()) -> np.ndarray:
    """Weights after one pass over (distinct coordinates, label) pairs; the last one is the bias."""
    alpha, beta, l1, l2 = rates
    z, n = np.zeros(2**BITS + 1), np.zeros(2**BITS + 1)

    def weights(at) -> np.ndarray:
        zs = z[at]
        least = np.where(np.arange(len(zs)) == len(zs) - 1, 0.0, l1)  # the bias is not shrunk
        return np.where(np.abs(zs) <= least, 0.0,
                        (np.sign(zs) * least - zs) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for at, label in examples:
        at = np.append(at, 2**BITS)
        w = weights(at)
        slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        grown = n[at] + slope * slope
        z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
        n[at] = grown
    return weights(slice(None))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, passes: int = 3,
                 id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Weights learnt from up to ``most_rows`` labelled documents outside the held-out fold."""
    sample = labelled_sample(docs, labels, "toxic", FOLDS, HELD_OUT, most_rows, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = []
        for batch in batches:
            for start, stop in pieces(batch.column("text")):
                part = batch.slice(start, stop - start)
                at, text = features(word_codes(part.column("text")))
                keys = np.unique(text << BITS | at)
                cuts = np.searchsorted(keys, np.arange(1, len(part)) << BITS)
                coords = (keys & (2**BITS - 1)).astype(np.int32)
                seen += zip(np.split(coords, cuts), part.column("label").to_pylist())
        w = learn(e for _ in range(passes) for e in seen)
        used = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(w[used])], names=["at", "weight"])

    # One bounded task learns: the order of the examples matters to an online learner.
    found = (sample.repartition(1).sortWithinPartitions("draw", "text")
             .mapInArrow(run, "at long, weight double").toPandas())
    w = np.zeros(2**BITS + 1, dtype=np.float32)
    w[found["at"]] = found["weight"]
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: doc_id, held_out, score and predicted.

    The score is the chance that a text is toxic, judged by its words alone.  A
    null text counts as empty and gets the score of the bias.  Without usable
    labels every score is 0.5.  Repeated rows are scored alike.
    """
    w = fit_toxicity(docs, labels, id_col=id_col, text_col=text_col)
    used = np.flatnonzero(w[:-1]).astype(np.int32)
    sparse, bias = (used, w[used]), float(w[-1])

    def work():
        dense = np.zeros(2**BITS, dtype=np.float32)
        dense[sparse[0]] = sparse[1]

        def score(texts: pa.Array) -> dict:
            at, text = features(word_codes(texts))
            hit = np.flatnonzero(dense[at])
            keys = np.unique(text[hit] << BITS | at[hit])
            bounds = np.searchsorted(keys, np.arange(len(texts) + 1) << BITS)
            total = sums_by_text(dense[keys & (2**BITS - 1)], bounds) + bias
            return {"score": 1 / (1 + np.exp(-np.clip(total, -35, 35)))}
        return score

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return (map_texts(rows, "text", ["doc_id"], "score double", work)
            .select("doc_id", in_fold(F.col("doc_id"), FOLDS, HELD_OUT).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
