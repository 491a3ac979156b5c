from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_in_order(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        docs = stage(spark, docs, tables).cache()
        after = {r.doc_id for r in docs.select("doc_id").collect()}
        assert after and after <= before
        if name != "shards":
            assert docs.columns == columns
    assert docs.columns[:len(columns)] == columns
    slots = Counter((r.shard, r.slot) for r in docs.select("shard", "slot").collect())
    assert max(slots.values()) == 1


def test_odd_rows_pass_every_stage(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(40)
    odd = spark.createDataFrame(
        [(None, None, None, None, None), (1, "", "en", None, 0), (2, None, None, "x", None),
         (None, "some words here", None, None, None)], docs.schema)
    odd = docs.unionByName(docs).unionByName(odd).withColumn("row_key", F.lit("mine")).withColumn("size", F.lit(1))
    for rows in (odd, odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, rows, tables).columns == odd.columns
            stage(spark, rows, tables).collect()
        assert corpus_pipeline.shard(spark, rows, tables).count() == rows.count()
    kept = corpus_pipeline.keep_distinct(spark, odd, tables)
    assert kept.where("doc_id > 2").groupBy("doc_id").count().where("count > 1").isEmpty()
