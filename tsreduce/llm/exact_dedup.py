"""Exact deduplication of whole texts, with built-in DataFrame functions only.

Most texts are unique, and a digest that occurs once proves it.  Only texts
whose digest occurs again go on.  They are combined in three steps, each of
which groups by the full text and so never merges two different texts that
share a digest: within each task before the shuffle, then in salted groups of
a digest, then over the salts.  However many copies a text has, no task sees
more than one row for it from each task before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsreduce.sources.store import fresh_dir

SALTS = 32


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row for each row of ``docs``: which copy of its text stays.

    Returns doc_id, keep_id (the largest id among equal texts), group_size, kept
    and text_sha256.  A null text counts as empty.  Null ids lose against any
    other id.  Exactly one row of a group is kept, also if its id is repeated.
    ``digest`` only narrows the search; the result doesn't depend on it.
    """
    spark = docs.sparkSession
    rows = (docs.select(F.col(id_col).alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .withColumn("digest", digest(F.col("text"))))
    repeated = rows.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1")
    # Written once: the row number must stay the same wherever it is read again.
    path = fresh_dir(spark, "exact-dedup")
    (rows.join(repeated, "digest", "left")
     .select("doc_id", "digest", F.sha2("text", 256).alias("text_sha256"),
             F.when(F.col("n").isNotNull(), F.col("text")).alias("text"),
             F.monotonically_increasing_id().alias("row"))
     .write.parquet(path))
    tagged = spark.read.parquet(path)

    shared = tagged.where("text is not null")
    winner = F.max(F.struct("doc_id", "row")).alias("best")
    salted = (shared.groupBy("digest", "text", F.pmod(F.xxhash64("row"), F.lit(SALTS)).alias("salt"))
              .agg(winner, F.count("*").alias("n")))
    groups = (salted.groupBy("digest", "text")
              .agg(F.max("best").alias("best"), F.sum("n").alias("group_size")))
    decided = (shared.join(groups, ["digest", "text"])
               .select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
                       (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256"))
    single = tagged.where("text is null").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    return single.unionByName(decided)
