"""Turn raw documents into a sharded training mix.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  ``run``
writes every stage's result to the shared folder before the next one reads it,
so a lost executor costs at most the stage that was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tsreduce.llm.decontaminate import drop_contaminated
from tsreduce.llm.quality import drop_poor
from tsreduce.llm.sharding import place_documents
from tsreduce.llm.shingle_join import drop_near_duplicates
from tsreduce.llm.source_mix import mix_documents
from tsreduce.operators.joins import materialize


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return drop_poor(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn and repeated so that sources reach their weights."""
    return mix_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their shard and their slot in it."""
    return place_documents(docs)


STAGES = [("quality", keep_good), ("near duplicates", keep_distinct),
          ("decontamination", keep_uncontaminated), ("mix", mix), ("shards", shard)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``; returns the sharded mix."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
