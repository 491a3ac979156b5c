"""All texts, their quality and their toxicity are made up for these tests."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from tsreduce.llm.quality import drop_poor, score_quality
from tsreduce.llm.toxicity import score_toxicity

WORDS = [f"{a}{b}{c}" for a in ("ta", "ro", "mi", "se") for b in ("n", "l", "s") for c in ("o", "a", "e", "u", "i")]


def corpus(spark, spoil, rows=1500, seed=1):
    rng = random.Random(seed)
    docs, labels = [], []
    for i in range(rows):
        words = [rng.choice(WORDS) for _ in range(rng.randrange(8, 80))]
        marked = i % 3 == 0
        docs.append((i, " ".join(spoil(words, rng) if marked else words), "x"))
        labels.append((i, int(not marked), int(marked)))
    docs += [(rows, "", "x"), (rows + 1, None, None), (None, "mila rona", "x"), (0, docs[0][1], "x"),
             (rows + 2, "tano " * 40_000, "x")]
    labels += [(rows, None, None), (None, 1, 0), (rows + 9, 1, 1)]
    return (spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(4),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), rows)


def check(found, label, rows, folds, fold, extra=5):
    assert len(found) == rows + extra
    held = [r for r in found if r.held_out and r.doc_id < rows]
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % folds == fold)
               for r in found)
    assert all(0 <= r.score <= 1 for r in found)
    assert sum(r.predicted == label(r.doc_id) for r in held) / len(held) > 0.95


def test_quality_of_held_out_documents(spark):
    docs, labels, rows = corpus(spark, lambda w, rng: [x.upper() + "!!" for x in w])
    check(score_quality(docs, labels).collect(), lambda i: int(i % 3 != 0), rows, 5, 0)
    kept = drop_poor(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert len(ids & set(range(0, rows, 3))) < rows * 0.02
    assert len(ids & set(range(rows)) - set(range(0, rows, 3))) > rows * 0.65


def test_toxicity_of_held_out_documents(spark):
    def insult(words, rng):
        words.insert(rng.randrange(len(words)), rng.choice(["Blargh", "blargh", "zonk,", "zonk,"]))
        return words
    docs, labels, rows = corpus(spark, insult)
    check(score_toxicity(docs, labels).collect(), lambda i: int(i % 3 == 0), rows, 3, 1)


@pytest.mark.parametrize("score", [score_quality, score_toxicity])
def test_without_documents_or_labels(spark, score):
    docs, labels, _ = corpus(spark, lambda w, rng: w, rows=20)
    assert score(docs.limit(0), labels).collect() == []
    assert {r.score for r in score(docs, labels.limit(0)).collect()} == {0.5}
    one = labels.where("quality = 1").withColumn("toxic", F.lit(0))
    assert len(score(docs, one).collect()) == 25
