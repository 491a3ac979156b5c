"""Running totals over huge groups, without a task that holds a whole group.

Rows are ordered by a random 64-bit key.  Its leading bits cut every group
into ranges of nearly equal size.  Totals of the ranges are small and are
summed up with a window; rows only meet the other rows of their own range.
The range of a row depends on its key alone, so a lost task can be run again.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_IN_RANGE = 50_000
LEAST_BITS = 10


def with_running_total(rows: DataFrame, group: list[str], key: str, ties: list[str],
                       value: str) -> DataFrame:
    """``rows`` with ``before``: the sum of ``value`` over the rows ahead of each in its group.

    Adds ``group_total`` too.  Columns in ``group`` hold no nulls; ``key`` is a
    long of random bits, and ``ties`` order rows that have the same key.
    """
    bits = max(LEAST_BITS, math.ceil(math.log2(max(1, rows.count()) / ROWS_IN_RANGE)))
    ranged = rows.withColumn("range", F.shiftrightunsigned(key, 64 - bits))
    totals = ranged.groupBy(*group, "range").agg(F.sum(value).alias("range_total"))
    whole = Window.partitionBy(*group)
    ahead = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*group, "range",
                           F.coalesce(F.sum("range_total").over(ahead), F.lit(0)).alias("range_before"),
                           F.sum("range_total").over(whole).alias("group_total"))
    inside = (Window.partitionBy(*group, "range").orderBy(key, *ties)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (ranged.join(totals, [*group, "range"])
            .withColumn("before", F.col("range_before")
                        + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("range", "range_before"))
