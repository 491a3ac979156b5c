"""Named jobs over the text tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsreduce.llm.decontaminate import find_contamination
from tsreduce.llm.exact_dedup import exact_groups
from tsreduce.llm.language_model import score_texts
from tsreduce.llm.line_dedup import drop_repeated_lines
from tsreduce.llm.piece_codec import decode_ids, encode_texts
from tsreduce.llm.quality import score_quality
from tsreduce.llm.sharding import assign_shards
from tsreduce.llm.shingle_join import near_duplicates
from tsreduce.llm.source_mix import plan_mix
from tsreduce.llm.token_counts import count_tokens
from tsreduce.llm.toxicity import score_toxicity


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources at weights 5, 2, 1 takes."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return plan_mix(docs).select("doc_id", "size", "source_size", "target", "taken", "copies")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts and the document of each that stays."""
    return exact_groups(_table(spark, tables_dir, "documents"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    return assign_shards(_table(spark, tables_dir, "documents"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    return count_tokens(_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones."""
    return score_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that also occur in benchmark items, and how many items they are from."""
    return find_contamination(_table(spark, tables_dir, "documents"),
                              _table(spark, tables_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 90% of their three-word shingles, directly or over others."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a recurrent model and under word frequencies."""
    return score_texts(_table(spark, tables_dir, "documents"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier line of any document."""
    return drop_repeated_lines(_table(spark, tables_dir, "documents"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids, end id included, and of the text they decode to."""
    coded = decode_ids(encode_texts(_table(spark, tables_dir, "documents")))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
