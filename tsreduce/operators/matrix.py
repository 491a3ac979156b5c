"""Time-by-series matrices of datasets, in long form.

A dataset is an ordered list of member series.  Its matrix X has one row per
timestamp and one column per member position.  Everything here keeps X in
long form, one row per cell (dataset_name, pos, ts_ms, value), and reduces it
with keyed aggregations, so no dataset, series or timestamp is gathered into
one task beyond the M values of one matrix row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsreduce.functions.columns import is_finite
from tsreduce.operators.joins import broadcast_if_small

DS = "dataset_name"

# Eligibility statuses, in the order they are tested.
STATUSES = ("no_members", "too_few_series", "unknown_series", "grid_mismatch",
            "bad_value", "too_few_points", "constant", "eligible")


def dataset_members(members: DataFrame) -> DataFrame:
    """Member rows (dataset_name, pos, series_id), one per (dataset_name, pos)."""
    return members.select(DS, "pos", "series_id").dropDuplicates([DS, "pos"])


def member_cells(members: DataFrame, current: DataFrame, n_members: int | None = None) -> DataFrame:
    """Cells of every member: (dataset_name, pos, series_id, ts_ms, value).

    A series listed at several positions or in several datasets yields one
    cell per listing.  The member list is broadcast when its counted size
    allows; otherwise the join shuffles on series_id with skew splitting.
    """
    if n_members is None:
        n_members = members.count()
    small = broadcast_if_small(members.select(DS, "pos", "series_id"), n_members * 160)
    return (current.select("series_id", "ts_ms", "value")
            .join(small, "series_id")
            .select(DS, "pos", "series_id", "ts_ms", "value"))


def eligibility(datasets: DataFrame, members: DataFrame, cells: DataFrame) -> DataFrame:
    """Classify every dataset by whether its current points form a PCA-ready matrix.

    ``cells`` are the member cells of current points with bad values kept.
    T is the set of timestamps of the member at pos 0.  The first status
    that applies, in ``STATUSES`` order, is reported.

    Output: dataset_name, n_series, n_points, status.
    """
    pos_stats = (cells.groupBy(DS, "pos")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.sum(F.when(~is_finite(F.col("value")), 1).otherwise(0)).alias("n_bad"),
                      F.min("value").alias("vmin"), F.max("value").alias("vmax")))
    # One pass over the member rows gives their number and the per-member flags.
    per_member = (members.select(DS, "pos").join(pos_stats, [DS, "pos"], "left")
                  .groupBy(DS)
                  .agg(F.count(F.lit(1)).alias("n_series"),
                       F.sum(F.when(F.col("n").isNull(), 1).otherwise(0)).alias("n_unknown"),
                       F.sum(F.coalesce(F.col("n_bad"), F.lit(0))).alias("n_bad"),
                       F.sum(F.when(F.col("vmin") == F.col("vmax"), 1).otherwise(0)).alias("n_const")))
    ts_stats = (cells.groupBy(DS, "ts_ms")
                .agg(F.count(F.lit(1)).alias("c"),
                     F.max((F.col("pos") == 0).cast("int")).alias("has0"))
                .groupBy(DS)
                .agg(F.min("c").alias("min_c"), F.sum("has0").alias("n_t")))
    j = datasets.select(DS).join(per_member, DS, "left").join(ts_stats, DS, "left")
    n_series = F.coalesce(F.col("n_series"), F.lit(0))
    status = (F.when(n_series == 0, "no_members")
              .when(n_series < 3, "too_few_series")
              .when(F.col("n_unknown") > 0, "unknown_series")
              .when(F.col("min_c") < n_series, "grid_mismatch")
              .when(F.col("n_bad") > 0, "bad_value")
              .when(F.col("n_t") < 3, "too_few_points")
              .when(F.col("n_const") == n_series, "constant")
              .otherwise("eligible"))
    return j.select(DS, n_series.cast("int").alias("n_series"),
                    F.coalesce(F.col("n_t"), F.lit(0)).cast("bigint").alias("n_points"),
                    status.alias("status"))


def restrict_to(cells: DataFrame, names: DataFrame, n_names: int) -> DataFrame:
    """Keep the cells of the datasets listed in ``names`` (one column dataset_name)."""
    return cells.join(broadcast_if_small(names.select(DS), n_names * 128), DS, "left_semi")


def assemble_vectors(cells: DataFrame) -> DataFrame:
    """One row per (dataset_name, ts_ms) with features[pos] = value, in position order.

    The cells are range-partitioned by (dataset_name, ts_ms): the grouping
    needs no further shuffle, a dataset with many timestamps spreads over
    many tasks, and each task holds a contiguous run of few datasets, so the
    per-task partial products of the covariance stay few.  Each group holds
    one matrix row.
    """
    rows = (cells.repartitionByRange(DS, "ts_ms").groupBy(DS, "ts_ms")
            .agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("pv")))
    return rows.select(DS, "ts_ms", F.transform("pv", lambda x: x["value"]).alias("features"))


def positions_by_name(cells: DataFrame, name_col: str = "series") -> tuple[DataFrame, int]:
    """Number the distinct series names of each dataset 0..M-1 in ascending byte order.

    Adds column pos and returns the number of (dataset, name) pairs.  Only
    the distinct names, at most the model width per dataset, reach the
    driver; they come back as a broadcast lookup.
    """
    names = sorted({(r[DS], r[name_col]) for r in cells.select(DS, name_col).distinct().collect()},
                   key=lambda x: (x[0].encode("utf-8"), x[1].encode("utf-8")))
    rows, seen = [], {}
    for ds, name in names:
        pos = seen.get(ds, 0)
        seen[ds] = pos + 1
        rows.append((ds, name, pos))
    spark = cells.sparkSession
    lookup = spark.createDataFrame(rows, f"{DS} string, {name_col} string, pos int")
    return cells.join(F.broadcast(lookup), [DS, name_col]), len(rows)


def require_complete(cells: DataFrame, what: str, width: int) -> None:
    """Raise ValueError unless every grid timestamp has all ``width`` finite cells.

    The grid is every timestamp having a cell of any series.  ``cells`` hold
    one row per (pos, ts_ms) of one dataset, with the aggregated value, null
    when the cell only had null inputs.  One aggregation decides it.
    """
    s = cells.agg(F.countDistinct("ts_ms").alias("n_ts"),
                  F.sum(is_finite(F.col("value")).cast("long")).alias("good")).collect()[0]
    if not s["n_ts"]:
        raise ValueError(f"{what}: no timestamps")
    missing = s["n_ts"] * width - (s["good"] or 0)
    if missing:
        raise ValueError(f"{what}: {missing} of the {s['n_ts'] * width} grid cells are missing "
                         f"or not finite")
