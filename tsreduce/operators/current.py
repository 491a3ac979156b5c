"""Current-row rules for the raw point and metadata tables.

Both tables receive repeated writes of the same key.  The current row of a
key is its latest write; ties go to the greatest value.  Spark's ordering of
structs gives exactly that rule: null sorts lowest and NaN highest among
doubles, so ``max(struct(loaded_at, value))`` picks the current point.

The aggregation is keyed by (series_id, ts_ms), so a series that holds a
large share of the rows still spreads over many tasks, and the partial
aggregation removes repeated rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsreduce.functions.columns import GRID_KEYS, bad_value_reason, parse_int_text, trim_ws


def current_points(points: DataFrame) -> DataFrame:
    """One row per (series_id, ts_ms) holding the current value, bad values kept.

    Output: series_id, ts_ms, value, loaded_at.
    """
    cur = (points
           .groupBy("series_id", "ts_ms")
           .agg(F.max(F.struct("loaded_at", "value")).alias("cur")))
    return cur.select("series_id", "ts_ms", F.col("cur.value").alias("value"),
                      F.col("cur.loaded_at").alias("loaded_at"))


def current_points_of(points: DataFrame, series: DataFrame, n_series_bound: int) -> DataFrame:
    """Current points of the listed series only (``series`` has a series_id column).

    The raw rows are filtered with a broadcast semi-join before the
    current-row aggregation, so series outside the list are never shuffled.
    """
    from tsreduce.operators.joins import broadcast_if_small

    ids = broadcast_if_small(series.select("series_id").distinct(), n_series_bound * 64)
    return current_points(points.join(ids, "series_id", "left_semi"))


def split_clean(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split current points into (clean, quarantine).

    clean: series_id, ts_ms, value with a finite value.
    quarantine: series_id, ts_ms, value, reason ('null' or 'non_finite').
    """
    tagged = current.withColumn("reason", bad_value_reason(F.col("value")))
    clean = tagged.where(F.col("reason").isNull()).select("series_id", "ts_ms", "value")
    quarantine = tagged.where(F.col("reason").isNotNull()).select(
        "series_id", "ts_ms", "value", "reason")
    return clean, quarantine


def clean_points(points: DataFrame) -> DataFrame:
    """Current points with null and non-finite values removed: series_id, ts_ms, value."""
    return split_clean(current_points(points))[0]


def latest_writes(meta: DataFrame) -> DataFrame:
    """The latest write of each (series_id, name) as it was sent, ties to the greatest value."""
    return (meta.groupBy("series_id", "name").agg(F.max(F.struct("updated_at", "value", "dtype")).alias("cur"))
            .select("series_id", "name", "cur.value", "cur.dtype", "cur.updated_at"))


def current_metadata(meta: DataFrame) -> DataFrame:
    """One row per (series_id, name): the latest write, ties to the greatest value.

    value is trimmed; num_value is the integer reading of the four grid keys.
    Output: series_id, name, value, dtype, num_value.
    """
    num = F.when(F.col("name").isin(*GRID_KEYS), parse_int_text(F.col("value")))
    return latest_writes(meta).select("series_id", "name", trim_ws(F.col("value")).alias("value"),
                                      "dtype", num.cast("bigint").alias("num_value"))


def grid_metadata(current_meta: DataFrame) -> DataFrame:
    """Pivot the grid keys of current metadata to one row per series with any entry.

    Output: series_id, start_ms, end_ms, period_ms, n_points (nulls where absent).
    """
    return (current_meta.groupBy("series_id")
            .agg(F.max(F.when(F.col("name") == "start_date", F.col("num_value"))).alias("start_ms"),
                 F.max(F.when(F.col("name") == "end_date", F.col("num_value"))).alias("end_ms"),
                 F.max(F.when(F.col("name") == "ref_period", F.col("num_value"))).alias("period_ms"),
                 F.max(F.when(F.col("name") == "nb_points", F.col("num_value"))).alias("n_points")))


def read_metadata(meta: DataFrame) -> DataFrame:
    """Grid metadata as integers for every series id present in the metadata table."""
    return grid_metadata(current_metadata(meta))
