"""Bring series with different timestamps onto one regular grid per dataset.

A grid time's value is the series' own value there, or lies on the straight
line between its nearest points before and after.  Each point carries its
successor, so it alone makes the grid values from its own time up to the next
point's; no point has to be looked up for a grid time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsreduce.operators.joins import broadcast_if_small

DS = "dataset_name"
#: Grid times made in one go: a hole of any length takes no more memory than this.
TIMES_IN_BLOCK = 10_000


def common_grids(members: DataFrame, profiles: DataFrame, least_series: int = 3,
                 least_times: int = 3) -> DataFrame:
    """(dataset_name, start_ms, step_ms, n_times) of the datasets that have a common grid.

    The grid runs from the latest first point of any member to the earliest
    last one, in steps of the largest member period.  A dataset has none if a
    member has fewer than two points, or if it would be shorter than
    ``least_times``.  ``profiles``: series_id, start_ms, end_ms, period_ms.
    """
    grids = (members.select(DS, "series_id").join(profiles, "series_id", "left").groupBy(DS)
             .agg(F.count("*").alias("n_series"), F.count("period_ms").alias("n_known"),
                  F.max("start_ms").alias("start_ms"), F.min("end_ms").alias("end_ms"),
                  F.max("period_ms").alias("step_ms"))
             .where((F.col("n_series") >= least_series) & (F.col("n_known") == F.col("n_series"))
                    & (F.col("end_ms") >= F.col("start_ms"))))
    n_times = F.call_function("div", F.col("end_ms") - F.col("start_ms"), F.col("step_ms")) + 1
    return grids.select(DS, "start_ms", "step_ms", n_times.alias("n_times")).where(F.col("n_times") >= least_times)


def _floor_div(a: Column, b: Column) -> Column:
    return F.call_function("div", a - F.pmod(a, b), b)


def on_grid(members: DataFrame, linked: DataFrame, grids: DataFrame, n_members: int) -> DataFrame:
    """Cells (dataset_name, pos, ts_ms, value) of every member at every time of its dataset's grid.

    ``linked``: series_id, ts_ms, value and next (ts_ms, value), the series' next
    point or null.
    """
    wanted = members.select(DS, "pos", "series_id").join(grids, DS)
    since = F.col("ts_ms") - F.col("start_ms")
    until = F.coalesce(F.col("next.ts_ms"), F.col("ts_ms") + 1) - F.col("start_ms")
    first = F.greatest(F.lit(0), -_floor_div(-since, F.col("step_ms")))
    last = F.least(F.col("n_times") - 1, _floor_div(until - 1, F.col("step_ms")))
    block = F.lit(TIMES_IN_BLOCK).cast("long")
    start = F.col("block") * block
    inside = F.sequence(F.greatest("first", start), F.least("last", start + block - 1))
    time = F.col("start_ms") + F.col("i") * F.col("step_ms")
    share = (F.col("time") - F.col("ts_ms")) / (F.col("next.ts_ms") - F.col("ts_ms"))
    value = (F.when(F.col("time") == F.col("ts_ms"), F.col("value"))
             .otherwise(F.col("value") + (F.col("next.value") - F.col("value")) * share))
    return (linked.join(broadcast_if_small(wanted, n_members * 192), "series_id")
            .withColumn("first", first).withColumn("last", last).where("first <= last")
            .withColumn("block", F.explode(F.sequence(_floor_div(F.col("first"), block), _floor_div(F.col("last"), block))))
            .withColumn("i", F.explode(inside)).withColumn("time", time)
            .select(DS, "pos", F.col("time").alias("ts_ms"), value.alias("value")))
