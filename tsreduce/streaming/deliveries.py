"""Exact counts of delivered points, kept across stops at any moment.

A micro-batch is counted on its own.  Its counts go to a folder that only this
attempt uses, and one marker row then names that attempt as the batch's.  What
a stopped attempt left is never read, and a batch that Spark repeats because
it stopped before its own commit is found to be marked and not counted again.
So nothing is lost or doubled, nothing is overwritten, and no running total
has to be held in memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tsreduce.functions.columns import is_finite
from tsreduce.sources.tables import SCHEMAS

KEYS = ["series_id", "load_day"]
COUNTS = "series_id string, load_day date, n_rows bigint, n_bad bigint, batch bigint, attempt string"
MARKERS = "batch bigint, attempt string"


def count_rows(points: DataFrame) -> DataFrame:
    """(series_id, load_day, n_rows, n_bad) of raw point rows; repeated rows count each time."""
    return (points.groupBy("series_id", F.to_date("loaded_at").alias("load_day"))
            .agg(F.count("*").alias("n_rows"), F.count_if(~is_finite(F.col("value"))).alias("n_bad")))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _markers(spark: SparkSession, root: str) -> DataFrame:
    # Two runs that overlap by mistake may both mark a batch; either attempt is whole.
    return _read(spark, f"{root}/counted_batches", MARKERS).groupBy("batch").agg(F.min("attempt").alias("attempt"))


def count_deliveries(spark: SparkSession, source_dir: str, root: str, files_per_batch: int = 1,
                     trigger: dict | None = None,
                     on_step: Callable[[int, str], None] = lambda batch, step: None) -> StreamingQuery:
    """Start counting the point files in ``source_dir`` that the store at ``root`` hasn't counted yet.

    By default the query ends once it has caught up.  ``on_step`` is told when
    a micro-batch is 'read', its counts are 'counted' and it is 'marked'.
    """
    def handle(rows: DataFrame, batch: int) -> None:
        on_step(batch, "read")
        if _markers(spark, root).where(F.col("batch") == batch).limit(1).count():
            return
        attempt = uuid.uuid4().hex
        count_rows(rows).write.parquet(f"{root}/counts/batch={batch}/attempt={attempt}")
        on_step(batch, "counted")
        (spark.createDataFrame([(batch, attempt)], MARKERS).coalesce(1)
         .write.mode("append").parquet(f"{root}/counted_batches"))
        on_step(batch, "marked")

    source = (spark.readStream.schema(SCHEMAS["ts_points"]).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    return (source.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/_checkpoints/deliveries")
            .trigger(**(trigger or {"availableNow": True})).start())


def delivery_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows delivered so far for each series and UTC day of loading: n_rows, and n_bad without a finite value."""
    whole = _read(spark, f"{root}/counts", COUNTS).join(F.broadcast(_markers(spark, root)), ["batch", "attempt"], "left_semi")
    return whole.groupBy(*KEYS).agg(F.sum("n_rows").alias("n_rows"), F.sum("n_bad").alias("n_bad"))


DELIVERY_COUNTS_SQL = """
SELECT series_id, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_day, count(*) AS n_rows,
       count(*) FILTER (value IS NULL OR NOT isfinite(value)) AS n_bad
FROM ts_points GROUP BY ALL"""
