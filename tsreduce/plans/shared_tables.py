"""Reductions of series built from the shared tables.

- event types: daily or hourly value totals per event type;
- embeddings: one series per embedding dimension over vector ids;
- ship flags: daily shipped quantity per return flag and line status.

Each builds long-form cells with one keyed aggregation, checks that the
time-by-series grid is complete (raising ValueError otherwise, before any
fit), then runs the shared PCA pipeline with k = 2 on centred data.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsreduce.functions.columns import DEFAULT_PATTERN, pc_name
from tsreduce.operators import matrix
from tsreduce.operators.pca import SizeBound
from tsreduce.operators.reduction import Reduction
from tsreduce.sources import derived
from tsreduce.sources.tables import Tables

DS = matrix.DS
K = 2


def _reduce_named_cells(cells: DataFrame, what: str) -> Reduction:
    # The aggregated grid (buckets x series) is small next to its source, and
    # the check, the fit and the projection all read it: keep it once.
    kept = cells.persist(StorageLevel.MEMORY_AND_DISK)
    ranked, width = matrix.positions_by_name(kept, "series")
    ranked = ranked.select(DS, "pos", "ts_ms", "value")
    matrix.require_complete(ranked, what, width)
    return Reduction(ranked, SizeBound(1, width), K)


def _variance(r: Reduction) -> DataFrame:
    return r.variance.drop(DS)


def event_type_reduction(spark: SparkSession, tables_dir: str, unit: str) -> Reduction:
    events = Tables(spark, tables_dir).events
    cells = derived.event_type_cells(events, unit, "events")
    return _reduce_named_cells(cells, f"events by {unit.lower()}")


def reduce_event_types_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily value totals of the event types reduced to two centred component series.

    Output: pc_id, func_id ('PC1', 'PC2'), ts_ms (midnight), value.
    """
    r = event_type_reduction(spark, tables_dir, "DAY")
    return r.scores(centred=True).select(
        "pc_id", pc_name(F.lit(DEFAULT_PATTERN), F.col("pc_id")).alias("func_id"),
        "ts_ms", F.col("score").alias("value"))


def reduce_event_types_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variance table of hourly value totals of the event types."""
    return _variance(event_type_reduction(spark, tables_dir, "HOUR"))


def reduce_embedding_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variance table of the embedding dimensions treated as series over vector ids."""
    emb = Tables(spark, tables_dir).embeddings
    derived.check_embeddings(emb)
    cells = derived.embedding_cells(emb, "embeddings").select(DS, "pos", "ts_ms", "value")
    return _variance(Reduction(cells, SizeBound(1, derived.EMBEDDING_WIDTH), K))


def reduce_ship_flags_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variance table of daily shipped quantity per return flag and line status pair."""
    cells = derived.ship_flag_cells(Tables(spark, tables_dir).lineitem, "lineitem")
    return _variance(_reduce_named_cells(cells, "lineitem by day"))
