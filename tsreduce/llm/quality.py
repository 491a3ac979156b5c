"""Text quality from a sparse ensemble of rules over simple statistics.

Small boosted trees propose rules: each path from a root to a node is a
conjunction of conditions on the statistics.  A lasso-penalised logistic
regression keeps the few that matter, and these become one Spark column
expression over the statistics of each document.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsreduce.llm.labelled import in_fold, labelled_sample
from tsreduce.llm.text_batches import map_texts, sealed
from tsreduce.llm.words import sums_by_text, text_bytes, word_codes

FOLDS, HELD_OUT = 5, 0
_KINDS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,;:?",
          "exclamation": b"!", "symbol": b"#$%&*+=<>@^~\\/_", "bracket": b"()[]{}|\"'`", "line": b"\n"}
STATISTICS = ["words", "word_length", *(f"{k}_share" for k in _KINDS), "beyond_ascii_share",
              "repeated_word_share", "distinct_word_share"]


def statistics(texts: pa.Array) -> dict:
    """The values of ``STATISTICS`` for each text; shares are of its bytes or words."""
    data, offsets = text_bytes(texts)
    codes, bounds = word_codes(texts)
    rows, kinds = len(texts), len(_KINDS) + 2
    kind = np.zeros(256, dtype=np.int64)
    for i, chars in enumerate(_KINDS.values(), 1):
        kind[list(chars)] = i
    kind[128:] = kinds - 1
    lengths = np.diff(offsets)
    counts = np.bincount(np.repeat(np.arange(rows) * kinds, lengths) + kind[data],
                         minlength=rows * kinds).reshape(rows, kinds)
    words = np.diff(bounds)
    text = np.repeat(np.arange(rows), words)
    again = np.zeros(len(codes))
    again[1:] = (codes[1:] == codes[:-1]) & (text[1:] == text[:-1])
    order = np.lexsort((codes, text))
    fresh = np.ones(len(codes))
    fresh[1:] = (codes[order][1:] != codes[order][:-1]) | (text[1:] != text[:-1])
    size, some = np.maximum(lengths, 1), np.maximum(words, 1)
    out = [words, lengths / some, *(counts[:, 1:] / size[:, None]).T,
           sums_by_text(again, bounds) / some, sums_by_text(fresh, bounds) / some]
    return {name: values.astype(np.float64) for name, values in zip(STATISTICS, out)}


class Condition(NamedTuple):
    statistic: int
    above: bool
    threshold: float


Rule = tuple[Condition, ...]


def applies(rule: Rule, x: np.ndarray) -> np.ndarray:
    return reduce(np.logical_and, [(x[:, s] > t) == above for s, above, t in rule])


def grow_rules(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3,
               least: int = 10, rate: float = 0.3) -> list[Rule]:
    """The distinct paths of ``trees`` boosted regression trees on the logistic loss."""
    cuts = [np.unique(np.quantile(x[:, s], np.linspace(0, 1, 65)[1:-1])) for s in range(x.shape[1])]
    bins = np.stack([np.searchsorted(c, x[:, s], side="left") for s, c in enumerate(cuts)], axis=1)
    rules: dict[Rule, None] = {}
    total = np.zeros(len(y))

    def split(rows: np.ndarray, slope: np.ndarray, path: Rule) -> None:
        best, where = 1e-9, None
        if len(path) < depth and len(rows) >= 2 * least:
            whole = slope[rows].sum()
            for s, c in enumerate(cuts):
                n = np.bincount(bins[rows, s], minlength=len(c) + 1).cumsum()[:-1]
                g = np.bincount(bins[rows, s], slope[rows], minlength=len(c) + 1).cumsum()[:-1]
                ok = (n >= least) & (len(rows) - n >= least)
                if ok.any():
                    m = np.where(ok, n, 1)
                    gain = np.where(ok, g * g / m + (whole - g) ** 2 / np.maximum(len(rows) - m, 1), 0)
                    gain -= whole**2 / len(rows)
                    if gain.max() > best:
                        best, where = gain.max(), (s, int(gain.argmax()))
        if path:
            rules[path] = None
        if where is None:
            p = prob[rows]
            total[rows] += rate * np.clip(slope[rows].sum() / max((p * (1 - p)).sum(), 1e-3), -4, 4)
            return
        s, at = where
        low = bins[rows, s] <= at
        for above, part in ((False, rows[low]), (True, rows[~low])):
            split(part, slope, (*path, Condition(s, above, float(cuts[s][at]))))

    for _ in range(trees):
        prob = 1 / (1 + np.exp(-total))
        split(np.arange(len(y)), y - prob, ())
    return list(rules)


def lasso_logistic(z: np.ndarray, y: np.ndarray, penalty: float = 2e-3,
                   steps: int = 400) -> tuple[np.ndarray, float]:
    """Sparse weights and the intercept, by accelerated proximal gradient steps."""
    a = np.column_stack([z, np.ones(len(z))]).astype(np.float32)
    v = np.ones(a.shape[1], np.float32)
    for _ in range(20):  # the largest curvature, which bounds the step
        v = a.T @ (a @ v)
        v /= np.linalg.norm(v)
    step = 4 * len(y) / (1.05 * np.linalg.norm(a.T @ (a @ v)))
    w = ahead = np.zeros(a.shape[1])
    t = 1.0
    for _ in range(steps):
        slope = a.T @ (1 / (1 + np.exp(-(a @ ahead.astype(np.float32)))) - y) / len(y)
        new = ahead - step * slope
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - step * penalty, 0)
        t, last = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        ahead, w = new + (last - 1) / t * (new - w), new
    return w[:-1], float(w[-1])


class QualityModel(NamedTuple):
    rules: list[Rule]
    weights: list[float]
    intercept: float

    def score(self) -> Column:
        """The chance of good quality as an expression over the columns ``STATISTICS``."""
        total = F.lit(self.intercept)
        for rule, weight in zip(self.rules, self.weights):
            holds = reduce(lambda a, b: a & b, [
                F.col(STATISTICS[s]) > t if above else F.col(STATISTICS[s]) <= t for s, above, t in rule])
            total = total + F.when(holds, F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def fit_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000,
                id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Rules learnt from up to ``most_rows`` labelled documents outside the held-out fold.

    Only the statistics of the sample reach the driver.
    """
    sample = labelled_sample(docs, labels, "quality", FOLDS, HELD_OUT, most_rows, id_col, text_col)
    fields = ", ".join(f"{s} double" for s in STATISTICS)
    found = (map_texts(sample, "text", ["label", "draw"], fields, lambda: statistics).toPandas()
             .sort_values(["draw", "label", *STATISTICS]))
    y = found["label"].to_numpy(np.float64)
    if len(y) == 0 or y.min() == y.max():
        return QualityModel([], [], 4.0 * (2 * y[0] - 1) if len(y) else 0.0)
    x = found[STATISTICS].to_numpy()
    rules = grow_rules(x, y)
    weights, intercept = lasso_logistic(np.column_stack([applies(r, x) for r in rules]), y)
    used = np.flatnonzero(weights)
    return QualityModel([rules[i] for i in used], [float(weights[i]) for i in used], intercept)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: doc_id, held_out, score and predicted.

    The score is the chance of good quality, judged by the text alone.  A null
    text counts as empty, and an empty text is scored like any other.  Without
    usable labels every score is 0.5; with labels of one kind all get that one.
    """
    model = fit_quality(docs, labels, id_col=id_col, text_col=text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    fields = ", ".join(f"{s} double" for s in STATISTICS)
    return (map_texts(rows, "text", ["doc_id"], fields, lambda: statistics)
            .select("doc_id", in_fold(F.col("doc_id"), FOLDS, HELD_OUT).alias("held_out"),
                    model.score().alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def drop_poor(docs: DataFrame, labels: DataFrame, threshold: float = 0.3,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with their own columns."""
    model = fit_quality(docs, labels, id_col=id_col, text_col=text_col)
    inner, own = sealed(docs)
    fields = ", ".join(f"{s} double" for s in STATISTICS)
    scored = map_texts(inner, inner.columns[docs.columns.index(text_col)], inner.columns, fields, lambda: statistics)
    return own(scored.where(model.score() >= threshold))
