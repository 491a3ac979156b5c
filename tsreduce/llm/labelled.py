"""Folds of documents, and bounded samples of labelled ones to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id as text leaves ``fold`` modulo ``folds``; false without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, folds: int, held_out: int,
                    most_rows: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Text and label (0 or 1) of up to ``most_rows`` labelled documents outside the held-out fold.

    The sample is drawn by a hash of the id, so it is the same in each run.  Its
    bound is what allows broadcasting it to the documents and learning from it in
    one task or on the driver.  Rows without an id or a label are left out.
    """
    known = (labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label"))
             .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
                    & ~in_fold(F.col("doc_id"), folds, held_out))
             .withColumn("draw", F.xxhash64("doc_id"))
             .orderBy("draw", "doc_id", "label").limit(most_rows))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.join(F.broadcast(known), "doc_id").select("text", "label", "draw")
