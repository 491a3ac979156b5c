import hashlib

from pyspark.sql import functions as F

from tsreduce.llm.exact_dedup import exact_groups

ROWS = [(1, "a b"), (2, "a b"), (3, "A b"), (4, ""), (5, None), (6, "x" * 50_000), (7, "x" * 50_000),
        (None, "a b"), (8, "only"), (2, "a b"), (9, "é"), (10, "é"), (11, "b a")]


def brute(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    return sorted(((i if i is not None else -1, max(x for x in groups[t or ""] if x is not None),
                    len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest())
                   for i, t in rows))


def run(spark, rows, **how):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit(0))
    return exact_groups(docs.repartition(5), **how).collect()


def check(found):
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.keep_id, r.group_size, r.text_sha256)
                  for r in found) == brute(ROWS)
    kept = [r for r in found if r.kept]
    assert len(kept) == len({t or "" for _, t in ROWS})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_groups_match_brute_force(spark):
    check(run(spark, ROWS))


def test_colliding_digests_do_not_merge_texts(spark):
    check(run(spark, ROWS, digest=F.length))


def test_empty_table(spark):
    assert run(spark, []) == []
