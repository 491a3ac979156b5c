"""Jobs over every dataset of a store whose points form a PCA-ready matrix.

All jobs share one pipeline, built lazily by ``DatasetReduction``:

    ts_points -> current points -> member cells -> eligibility
              -> cells of eligible datasets -> feature vectors
              -> column means -> centred vectors -> covariance -> axes
              -> scores

Each stage is a keyed aggregation or a join against a counted small side,
so the pipeline plans as a handful of shuffles whatever the number of
datasets, and each eligible dataset's matrix is processed in parallel.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsreduce.functions.columns import DEFAULT_PATTERN, pc_name
from tsreduce.operators import matrix, pca
from tsreduce.operators.current import current_points_of
from tsreduce.operators.joins import broadcast_if_small, materialize
from tsreduce.operators.reduction import Reduction
from tsreduce.sources.tables import Tables

DS = matrix.DS


class DatasetReduction:
    """Lazy pipeline from raw tables to the principal components of eligible datasets."""

    def __init__(self, spark: SparkSession, tables_dir: str, k: int = 2):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)
        self.k = k

    # -- inputs -----------------------------------------------------------
    @cached_property
    def members(self) -> DataFrame:
        return matrix.dataset_members(self.tables.ts_members)

    @cached_property
    def n_members(self) -> int:
        return self.tables.ts_members.count()

    @cached_property
    def n_datasets(self) -> int:
        return self.tables.ts_datasets.count()

    @cached_property
    def size(self) -> pca.SizeBound:
        return pca.SizeBound(self.n_datasets, self.n_members)

    @cached_property
    def current(self) -> DataFrame:
        return current_points_of(self.tables.ts_points, self.members, self.n_members)

    @cached_property
    def cells_all(self) -> DataFrame:
        # The current points of all members, read by the eligibility checks and
        # by every eligible dataset's matrix: aggregated from the raw rows once.
        return (matrix.member_cells(self.members, self.current, self.n_members)
                .persist(StorageLevel.MEMORY_AND_DISK))

    # -- eligibility ------------------------------------------------------
    @cached_property
    def status(self) -> DataFrame:
        # One row per dataset; written once so the many plans that filter on
        # it do not recompute the eligibility aggregations.
        return materialize(matrix.eligibility(self.tables.ts_datasets, self.members,
                                              self.cells_all))

    @cached_property
    def eligible(self) -> DataFrame:
        return self.status.where(F.col("status") == "eligible").select(DS, "n_series", "n_points")

    @cached_property
    def cells(self) -> DataFrame:
        return matrix.restrict_to(self.cells_all, self.eligible, self.n_datasets)

    # -- matrix and model -------------------------------------------------
    @cached_property
    def core(self) -> Reduction:
        return Reduction(self.cells, self.size, self.k)

    @property
    def vectors(self) -> DataFrame:
        return self.core.vectors

    @property
    def stats(self) -> DataFrame:
        return self.core.stats

    @property
    def covariance(self) -> DataFrame:
        return self.core.covariance

    @property
    def axes(self) -> DataFrame:
        return self.core.axes

    @property
    def model(self) -> DataFrame:
        return self.core.model

    def scores(self, centred: bool) -> DataFrame:
        return self.core.scores(centred)

    def release(self) -> None:
        """Drop the kept member cells and vectors once results have been written."""
        if "cells_all" in self.__dict__:
            self.__dict__["cells_all"].unpersist()
        if "core" in self.__dict__:
            self.core.release()

    def series_ids(self, axes: DataFrame) -> DataFrame:
        small = broadcast_if_small(self.members, self.n_members * 160)
        return axes.join(small, [DS, "pos"])


def _reduction(spark: SparkSession, tables_dir: str) -> DatasetReduction:
    return DatasetReduction(spark, tables_dir, k=2)


def eligible_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every dataset: no_members, too_few_series, ..., constant or eligible."""
    return _reduction(spark, tables_dir).status


def assemble_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One feature vector per timestamp of each eligible dataset, in member order."""
    return _reduction(spark, tables_dir).vectors


def series_covariance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full M x M sample covariance of each eligible dataset."""
    return _reduction(spark, tables_dir).covariance


def pca_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top two sign-fixed principal axes of each eligible dataset, one row per loading."""
    r = _reduction(spark, tables_dir)
    return r.series_ids(r.axes).select(DS, "pc_id", "pos", "series_id", "loading")


def pca_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncentred scores x_t . v_i of each eligible dataset on its two axes."""
    return _reduction(spark, tables_dir).scores(centred=False)


def pca_project_centered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centred scores (x_t - mu) . v_i of each eligible dataset on its two axes."""
    return _reduction(spark, tables_dir).scores(centred=True)


def explained_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eigenvalue over trace for the two leading components of each eligible dataset."""
    return pca.explained(_reduction(spark, tables_dir).axes).select(
        DS, "pc_id", "explained_variance")


def cumulative_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of explained variance per eligible dataset."""
    return pca.variance_table(_reduction(spark, tables_dir).axes).select(
        DS, "pc_id", "cumulative_explained_variance")


def variance_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PC_1..PC_k rows of explained and cumulative variance per eligible dataset."""
    return pca.variance_table(_reduction(spark, tables_dir).axes)


def split_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncentred scores as columns pc_1 and pc_2, one row per timestamp."""
    r = _reduction(spark, tables_dir)
    scored = r.core.score_arrays(centred=False)
    return scored.select(DS, "ts_ms", F.col("scores")[0].alias("pc_1"),
                         F.col("scores")[1].alias("pc_2"))


def _named(scores: DataFrame) -> DataFrame:
    return scores.select(DS, "pc_id", pc_name(F.lit(DEFAULT_PATTERN), F.col("pc_id")).alias("func_id"),
                         "ts_ms", F.col("score").alias("value"))


def components_to_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One named series per component from the uncentred scores."""
    return _named(_reduction(spark, tables_dir).scores(centred=False))


def reduce_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two centred, named component series per eligible dataset; nothing is written."""
    return _named(_reduction(spark, tables_dir).scores(centred=True))


def standardized(r: DatasetReduction, k: int) -> Reduction:
    """The reduction of ``r`` with each member column z-normalised (constant columns become 0)."""
    std = r.stats.select(DS, "pos", "mean", "std")
    z = (r.cells.join(broadcast_if_small(std, r.n_members * 96), [DS, "pos"])
         .withColumn("value", F.when(F.col("std") > 0, (F.col("value") - F.col("mean")) / F.col("std"))
                     .otherwise(F.lit(0.0)))
         .select(DS, "pos", "ts_ms", "value"))
    return Reduction(z, r.size, k)


def standardized_pca(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variance table after z-normalising each member column."""
    return standardized(_reduction(spark, tables_dir), k=2).variance


# -- reference SQL (DuckDB) ----------------------------------------------------

# Status of each dataset, following the definition of T (pos 0's timestamps)
# member by member rather than the aggregate shortcut the Spark plan uses.
ELIGIBLE_DATASETS_SQL = """
WITH cur AS (
  SELECT series_id, ts_ms, value FROM (
    SELECT series_id, ts_ms, value,
           row_number() OVER (PARTITION BY series_id, ts_ms
                              ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
    FROM ts_points) WHERE rn = 1),
cells AS (SELECT m.dataset_name, m.pos, c.ts_ms, c.value
          FROM ts_members m JOIN cur c USING (series_id)),
w AS (SELECT dataset_name, count(*) AS m FROM ts_members GROUP BY dataset_name),
ps AS (SELECT m.dataset_name, m.pos, count(c.ts_ms) AS n,
              sum(CASE WHEN c.ts_ms IS NOT NULL AND (c.value IS NULL OR isnan(c.value)
                                                     OR isinf(c.value)) THEN 1 ELSE 0 END) AS nbad,
              min(c.value) AS vmin, max(c.value) AS vmax
       FROM ts_members m LEFT JOIN cells c USING (dataset_name, pos) GROUP BY ALL),
pd AS (SELECT dataset_name, sum(CASE WHEN n = 0 THEN 1 ELSE 0 END) AS n_unknown,
              sum(nbad) AS n_bad, sum(CASE WHEN vmin = vmax THEN 1 ELSE 0 END) AS n_const
       FROM ps GROUP BY dataset_name),
t0 AS (SELECT dataset_name, ts_ms FROM cells WHERE pos = 0),
nt AS (SELECT dataset_name, count(*) AS n_t FROM t0 GROUP BY dataset_name),
tm AS (SELECT c.dataset_name, c.pos, count(*) AS n_all, count(t0.ts_ms) AS n_in
       FROM cells c LEFT JOIN t0 USING (dataset_name, ts_ms) GROUP BY ALL),
mm AS (SELECT tm.dataset_name,
              sum(CASE WHEN n_all <> coalesce(nt.n_t, 0) OR n_in <> coalesce(nt.n_t, 0)
                       THEN 1 ELSE 0 END) AS n_mismatch
       FROM tm LEFT JOIN nt USING (dataset_name) GROUP BY tm.dataset_name)
SELECT d.dataset_name, CAST(coalesce(w.m, 0) AS INTEGER) AS n_series,
       CAST(coalesce(nt.n_t, 0) AS BIGINT) AS n_points,
       CASE WHEN coalesce(w.m, 0) = 0 THEN 'no_members'
            WHEN w.m < 3 THEN 'too_few_series'
            WHEN pd.n_unknown > 0 THEN 'unknown_series'
            WHEN mm.n_mismatch > 0 THEN 'grid_mismatch'
            WHEN pd.n_bad > 0 THEN 'bad_value'
            WHEN coalesce(nt.n_t, 0) < 3 THEN 'too_few_points'
            WHEN pd.n_const = w.m THEN 'constant'
            ELSE 'eligible' END AS status
FROM ts_datasets d LEFT JOIN w USING (dataset_name) LEFT JOIN pd USING (dataset_name)
LEFT JOIN nt USING (dataset_name) LEFT JOIN mm USING (dataset_name)"""
