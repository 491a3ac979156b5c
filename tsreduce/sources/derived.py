"""Series derived from the shared tables: event totals, embedding dimensions, shipments.

Each builder returns long-form cells (dataset_name, series, ts_ms, value),
one row per series and time bucket, aggregated with a keyed partial
aggregation.  Time buckets are computed on zone-free wall-clock timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsreduce.functions.columns import is_finite

DS = "dataset_name"
EMBEDDING_WIDTH = 64


def _bucket_ms(ts, unit: str):
    """Epoch ms of the start of the wall-clock day or hour of a zone-free timestamp."""
    wall = ts.cast("timestamp_ntz")
    day_ms = F.datediff(F.to_date(wall), F.lit("1970-01-01").cast("date")).cast("bigint") * 86_400_000
    if unit == "DAY":
        return day_ms
    if unit == "HOUR":
        return day_ms + F.hour(wall).cast("bigint") * 3_600_000
    raise ValueError(f"unsupported time unit {unit!r}")


def event_type_cells(events: DataFrame, unit: str = "DAY", name: str = "events") -> DataFrame:
    """Total value per event type and day (or hour) of ts.

    Values are rounded to two decimals and summed exactly as decimals before
    the total is read as a double.  Rows with a null ts or event_type are
    ignored; null values are skipped, so a cell of only nulls is null.
    """
    rows = events.where(F.col("ts").isNotNull() & F.col("event_type").isNotNull())
    return (rows.select(F.col("event_type").alias("series"),
                        _bucket_ms(F.col("ts"), unit).alias("ts_ms"),
                        F.col("value").cast("decimal(18,2)").alias("v"))
            .groupBy("series", "ts_ms")
            .agg(F.sum("v").cast("double").alias("value"))
            .withColumn(DS, F.lit(name)))


def ship_flag_cells(lineitem: DataFrame, name: str = "lineitem") -> DataFrame:
    """Total l_quantity per (return flag || line status) and day of l_shipdate."""
    rows = lineitem.where(F.col("l_returnflag").isNotNull() & F.col("l_linestatus").isNotNull()
                          & F.col("l_shipdate").isNotNull())
    return (rows.select(F.concat("l_returnflag", "l_linestatus").alias("series"),
                        _bucket_ms(F.col("l_shipdate"), "DAY").alias("ts_ms"),
                        F.col("l_quantity").alias("q"))
            .groupBy("series", "ts_ms")
            .agg(F.sum("q").alias("value"))
            .withColumn(DS, F.lit(name)))


def check_embeddings(embeddings: DataFrame, width: int = EMBEDDING_WIDTH) -> None:
    """Raise ValueError unless every row has a non-null embedding of ``width`` finite elements."""
    bad = embeddings.where(
        F.col("embedding").isNull() | (F.size("embedding") != width)
        | F.exists("embedding", lambda x: ~is_finite(x.cast("double")))
        | F.col("vec_id").isNull())
    n_bad = bad.count()
    if n_bad:
        raise ValueError(f"embeddings: {n_bad} rows lack a complete finite {width}-element vector")


def embedding_cells(embeddings: DataFrame, name: str = "embeddings") -> DataFrame:
    """One cell per (vector, dimension): series d00.., time vec_id * 1000, value as double.

    Positions are the element indexes, so no ranking of names is needed.
    """
    return (embeddings.select("vec_id", F.posexplode("embedding").alias("pos", "v"))
            .select(F.lit(name).alias(DS), F.col("pos").cast("int").alias("pos"),
                    F.format_string("d%02d", F.col("pos")).alias("series"),
                    (F.col("vec_id") * 1000).alias("ts_ms"),
                    F.col("v").cast("double").alias("value")))
