import random
import re

import pytest
from pyspark.sql import functions as F

from tsreduce.llm.source_mix import plan_mix

DOCS = "doc_id long, text string, source string"


def share_out(sizes, weights=(5, 2, 1), most=3):
    """Targets by repeated resharing of the excess."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode("utf-32-be")))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, out = float(sum(sizes.values())), set(order), {}
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total >= most * sizes[s]}
        if not full:
            return out | {s: left * weight[s] / total for s in open_}
        out |= {s: most * float(sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return out


def test_targets_and_taken_words(spark):
    rng = random.Random(5)
    names = ["a", "b", None, "", "￿", "\U0001f600", "tiny"]
    rows = [(i, "\x0bw x " * rng.randrange(1, 60), rng.choice(names[:-1])) for i in range(600)]
    rows += [(600 + i, "one two", "tiny") for i in range(3)]
    rows += [(700, None, "a"), (701, "", "a"), (None, "no id", "b"), (702, "again", "b"), (702, "again", "b")]
    docs = spark.createDataFrame(rows, DOCS).repartition(7)
    found = plan_mix(docs).collect()
    assert len(found) == len(rows)
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    targets = share_out(sizes)
    taken = dict.fromkeys(sizes, 0)
    for r in found:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
        assert r.taken == r.size * r.copies <= 3 * r.size
        taken[r.source] += r.taken
    longest = max(r.size for r in found)
    assert all(abs(taken[s] - targets[s]) <= longest / 2 + 1e-6 for s in sizes)
    again = plan_mix(docs.repartition(3)).collect()
    key = lambda r: (str(r.doc_id), r.taken)
    assert sorted(map(key, again)) == sorted(map(key, found))


def test_share_of_a_third_takes_a_third(spark):
    docs = spark.range(900).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"),
                                   F.lit("s").alias("source"))
    assert plan_mix(docs, share=1 / 3).agg(F.sum("taken")).first()[0] == pytest.approx(900, abs=3)


def test_empty_table_and_empty_texts(spark):
    assert plan_mix(spark.createDataFrame([], DOCS)).collect() == []
    found = plan_mix(spark.createDataFrame([(1, "", "a"), (2, None, None)], DOCS)).collect()
    assert [(r.taken, r.target) for r in found] == [(0, 0.0)] * 2
