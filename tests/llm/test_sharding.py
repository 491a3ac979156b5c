import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tsreduce.llm.sharding import Shard, assign_shards, even_tree, shard_of

DOCS = "doc_id long, text string"


def shards_of(spark, tree, n=20_000):
    return [r.s for r in spark.range(n).select(shard_of(F.xxhash64("id"), tree).alias("s")).collect()]


def test_one_more_shard_only_takes_rows_itself(spark):
    for n in (8, 9, 10):
        old, new = shards_of(spark, even_tree(n)), shards_of(spark, even_tree(n + 1))
        moved = [b for a, b in zip(old, new) if a != b]
        assert set(moved) == {n}
        assert len(moved) == pytest.approx(20_000 / (n + 1), rel=0.1)


def test_weights_set_shares_and_confine_movement(spark):
    tree = even_tree(8)
    heavier = [Shard(*s[:3], 3.0) if s.number == 0 else s for s in tree]
    old, new = shards_of(spark, tree), shards_of(spark, heavier)
    assert Counter(new)[0] == pytest.approx(20_000 * 6 / 10 * 4 / 6 * 3 / 4, rel=0.1)
    region = {s.number: s.region for s in tree}
    # Nothing moves within or into a region whose weights stayed as they were.
    assert all(region[b] == region[0] for a, b in zip(old, new) if a != b)


def test_rows_slots_and_odd_rows(spark):
    rows = [(i, f"text {i % 7}") for i in range(500)]
    rows += [(None, None), (None, "a"), (3, "text 3"), (501, ""), (502, "é" * 70_000)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("shard", F.lit("mine"))
    found = assign_shards(docs).collect()
    assert len(found) == len(rows)
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 8)
    assert slots.keys() == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    expected = sorted((len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t in rows)
    assert sorted((r.size, r.text_crc32) for r in found) == expected
    assert assign_shards(spark.createDataFrame([], DOCS)).collect() == []
