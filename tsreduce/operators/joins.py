"""Joins against small sides whose size is checked before broadcasting.

A side is broadcast only when a count proves it small.  Otherwise the join
is left to the planner as a shuffle join; with adaptive execution and skew
join handling on, a key holding a large share of the big side is split
over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest broadcast side, in estimated bytes.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def broadcast_if_small(df: DataFrame, est_bytes: int,
                       limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast when the size bound ``est_bytes`` fits the limit, else return df.

    ``est_bytes`` must be an upper bound derived from counted rows of ``df``
    or of the table it comes from.
    """
    if est_bytes <= limit_bytes:
        return F.broadcast(df)
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Write a small summary table to the shared scratch folder and read it back.

    Used for per-request and per-dataset summaries that many later plans
    reuse.  The written table cuts their lineage, so later plans start from
    a file scan instead of repeating the summary's whole plan, and a lost
    executor does not force the summary to be recomputed.
    """
    from tsreduce.sources.store import fresh_dir

    path = fresh_dir(df.sparkSession, "summary")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
