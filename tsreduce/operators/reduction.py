"""Lazy PCA pipeline over validated long-form cells of one or more datasets."""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from tsreduce.operators import matrix, pca
from tsreduce.operators.joins import materialize

DS = matrix.DS


class Reduction:
    """Vectors, means, covariance, axes and scores of complete matrices.

    ``cells`` hold (dataset_name, pos, ts_ms, value) with exactly one finite
    value per position and timestamp of each dataset.  ``k_per_dataset``
    (dataset_name, k) lets datasets keep different numbers of components.
    ``vectors`` are the same cells as matrix rows, if the caller has them already.
    """

    def __init__(self, cells: DataFrame, size: pca.SizeBound, k: int = 2,
                 k_per_dataset: DataFrame | None = None, vectors: DataFrame | None = None):
        self.cells = cells
        self.size = size
        self.k = k
        self.k_per_dataset = k_per_dataset
        if vectors is not None:
            self.vectors = vectors

    @cached_property
    def vectors(self) -> DataFrame:
        # Read by the covariance pass and by the projection.
        return matrix.assemble_vectors(self.cells).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def stats(self) -> DataFrame:
        return pca.column_stats(self.cells)

    @cached_property
    def means(self) -> DataFrame:
        # One row per dataset, joined by several plans.
        return materialize(pca.mean_vectors(self.stats))

    @cached_property
    def centred(self) -> DataFrame:
        return pca.centre(self.vectors, self.means, self.size)

    @cached_property
    def covariance(self) -> DataFrame:
        return pca.covariance(self.centred, self.means, self.size)

    @cached_property
    def axes(self) -> DataFrame:
        # The model: M x k loadings per dataset.
        return materialize(pca.fit_axes(self.covariance, self.k, self.k_per_dataset, self.size))

    @cached_property
    def model(self) -> DataFrame:
        return pca.axis_arrays(self.axes).join(self.means.select(DS, "mean"), DS)

    @cached_property
    def variance(self) -> DataFrame:
        return pca.variance_table(self.axes)

    def score_arrays(self, centred: bool) -> DataFrame:
        src = self.centred if centred else self.vectors
        return pca.project(src, self.model, self.size, self.k, centred)

    def scores(self, centred: bool) -> DataFrame:
        return pca.scores_long(self.score_arrays(centred))

    def release(self) -> None:
        """Drop the kept vectors once every result built on them has been written."""
        if "vectors" in self.__dict__:
            self.__dict__["vectors"].unpersist()
