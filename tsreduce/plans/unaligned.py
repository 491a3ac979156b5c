"""Reduction of datasets whose series were not recorded on the same timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsreduce.operators import current, matrix, pca, profile, regrid
from tsreduce.operators.joins import materialize
from tsreduce.operators.reduction import Reduction
from tsreduce.sources.tables import Tables

DS = "dataset_name"


def reduce_unaligned_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two centred component series of every dataset, on a grid that all its series cover.

    Late starts, holes, bad values and differing steps are bridged by straight
    lines between a series' clean points.  Datasets without a common grid of
    three times, or in which nothing changes, give no rows.
    """
    tables = Tables(spark, tables_dir)
    n_members = tables.ts_members.count()
    members = matrix.dataset_members(tables.ts_members)
    clean, _ = current.split_clean(current.current_points_of(tables.ts_points, members, n_members))
    clean = materialize(clean)
    spans = materialize(profile.series_spans(clean))
    linked = materialize(profile.with_next(clean, spans, ["value"]))
    gaps = linked.where("next is not null").select("series_id", (F.col("next.ts_ms") - F.col("ts_ms")).alias("gap"))
    profiles = spans.join(profile.modal_gap(gaps), "series_id").select(
        "series_id", F.col("start").alias("start_ms"), F.col("end").alias("end_ms"), F.col("period").alias("period_ms"))
    grids = materialize(regrid.common_grids(members, profiles))
    cells = materialize(regrid.on_grid(members, linked, grids, n_members))
    changing = (cells.groupBy(DS, "pos").agg((F.min("value") < F.max("value")).alias("changes"))
                .where("changes").select(DS).distinct())
    cells = matrix.restrict_to(cells, materialize(changing), n_members)
    reduction = Reduction(cells, pca.SizeBound(n_members, n_members), k=2)
    return reduction.scores(centred=True).select(DS, "pc_id", "ts_ms", F.col("score").alias("value"))
