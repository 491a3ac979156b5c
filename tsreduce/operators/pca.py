"""Principal component analysis of many datasets at once.

For a dataset with matrix X (N x M), column means mu and covariance
C = (X - mu)'(X - mu) / (N - 1), the axes are the unit eigenvectors of C for
its k largest eigenvalues.  Each axis is negated if needed so that its entry
of largest magnitude is positive; among equal magnitudes the lowest position
decides.

Plan shape:

1. means per (dataset, pos): a partial aggregation over the cells;
2. centred Gram sums: each task multiplies its centred rows with NumPy
   (X_c' X_c per dataset, a BLAS call) and emits one M x M partial per
   dataset it holds; a keyed sum adds the partials.  Centring before the
   products keeps a large common offset from cancelling precision;
3. eigendecomposition: one task per dataset over its M x M covariance;
4. projection: a JVM-side dot product of each matrix row with the axes.

The M x M covariance of one dataset is the largest object in one place, which
bounds practical widths to a few thousand series; ``iterative`` offers a fit
that never forms it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tsreduce.functions.columns import pc_label
from tsreduce.operators.joins import broadcast_if_small

DS = "dataset_name"


class SizeBound:
    """Counted upper bounds used to decide broadcasts of per-dataset model rows.

    n_datasets bounds the number of datasets; n_members bounds the sum of
    their widths, so per-dataset vectors of M doubles total at most
    8 * n_members bytes per vector.
    """

    def __init__(self, n_datasets: int, n_members: int):
        self.n_datasets = n_datasets
        self.n_members = n_members

    def per_dataset_bytes(self) -> int:
        return 128 * self.n_datasets

    def vector_bytes(self, n_vectors: int) -> int:
        return self.per_dataset_bytes() + 8 * self.n_members * n_vectors + 16 * self.n_members


GRAM_SCHEMA = T.StructType([
    T.StructField(DS, T.StringType()), T.StructField("pos_i", T.IntegerType()),
    T.StructField("pos_j", T.IntegerType()), T.StructField("s", T.DoubleType())])

AXES_SCHEMA = T.StructType([
    T.StructField(DS, T.StringType()), T.StructField("pc_id", T.IntegerType()),
    T.StructField("pos", T.IntegerType()), T.StructField("loading", T.DoubleType()),
    T.StructField("eigenvalue", T.DoubleType()), T.StructField("total_variance", T.DoubleType())])


def column_stats(cells: DataFrame) -> DataFrame:
    """Per (dataset_name, pos): n, mean and population deviation of the cell values."""
    return (cells.groupBy(DS, "pos")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
                 F.stddev_pop("value").alias("std")))


def mean_vectors(stats: DataFrame) -> DataFrame:
    """(dataset_name, n_rows, mean array in position order) from ``column_stats``."""
    return (stats.groupBy(DS)
            .agg(F.max("n").alias("n_rows"),
                 F.sort_array(F.collect_list(F.struct("pos", "mean"))).alias("pm"))
            .select(DS, "n_rows", F.transform("pm", lambda x: x["mean"]).alias("mean")))


def centre(vectors: DataFrame, means: DataFrame, size: "SizeBound") -> DataFrame:
    """Subtract each dataset's mean vector from its feature vectors: adds column xc."""
    small = broadcast_if_small(means.select(DS, "mean"), size.vector_bytes(1))
    return (vectors.join(small, DS)
            .withColumn("xc", F.zip_with("features", "mean", lambda x, m: x - m))
            .drop("mean"))


def _gram_partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    acc: dict[str, np.ndarray] = {}
    for pdf in batches:
        for name, grp in pdf.groupby(DS, sort=False):
            xc = np.vstack(grp["xc"].to_numpy()).astype(np.float64, copy=False)
            g = xc.T @ xc
            if name in acc:
                acc[name] += g
            else:
                acc[name] = g
    for name, g in acc.items():
        m = g.shape[0]
        ii, jj = np.indices((m, m))
        yield pd.DataFrame({DS: name, "pos_i": ii.ravel().astype(np.int32),
                            "pos_j": jj.ravel().astype(np.int32), "s": g.ravel()})


def covariance(centred: DataFrame, means: DataFrame, size: "SizeBound") -> DataFrame:
    """Sample covariance per (dataset_name, pos_i, pos_j) from centred vectors (column xc)."""
    partial = centred.select(DS, "xc").mapInPandas(_gram_partials, GRAM_SCHEMA)
    sums = partial.groupBy(DS, "pos_i", "pos_j").agg(F.sum("s").alias("s"))
    n = broadcast_if_small(means.select(DS, "n_rows"), size.per_dataset_bytes())
    return (sums.join(n, DS)
            .select(DS, "pos_i", "pos_j",
                    (F.col("s") / (F.col("n_rows") - 1)).alias("covariance")))


def sign_fix(vec: np.ndarray) -> np.ndarray:
    """Negate an axis unless its entry of largest magnitude (lowest index on ties) is positive."""
    idx = int(np.argmax(np.abs(vec)))
    return -vec if vec[idx] < 0 else vec


def _eigen_task(k_default: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        name = pdf[DS].iloc[0]
        m = int(max(pdf["pos_i"].max(), pdf["pos_j"].max())) + 1
        c = np.zeros((m, m))
        c[pdf["pos_i"].to_numpy(), pdf["pos_j"].to_numpy()] = pdf["covariance"].to_numpy()
        c = (c + c.T) / 2.0
        k = int(pdf["k"].iloc[0]) if "k" in pdf.columns else k_default
        k = min(k, m)
        w, v = np.linalg.eigh(c)
        order = np.argsort(w)[::-1][:k]
        total = float(np.trace(c))
        rows = []
        for rank, idx in enumerate(order, start=1):
            axis = sign_fix(v[:, idx])
            lam = float(w[idx])
            for pos in range(m):
                rows.append((name, rank, pos, float(axis[pos]), lam, total))
        return pd.DataFrame(rows, columns=[f.name for f in AXES_SCHEMA.fields])
    return run


def fit_axes(cov: DataFrame, k: int = 2, k_per_dataset: DataFrame | None = None,
             size: "SizeBound | None" = None) -> DataFrame:
    """Top-k axes per dataset from its covariance rows.

    ``k_per_dataset`` (dataset_name, k) overrides ``k`` per dataset.
    Output: dataset_name, pc_id, pos, loading, eigenvalue, total_variance.
    """
    src = cov
    if k_per_dataset is not None:
        bound = size.per_dataset_bytes() if size is not None else 0
        src = cov.join(broadcast_if_small(k_per_dataset.select(DS, "k"), bound), DS)
    return src.groupBy(DS).applyInPandas(_eigen_task(k), AXES_SCHEMA)


def explained(axes: DataFrame) -> DataFrame:
    """(dataset_name, pc_id, eigenvalue, explained_variance) from fitted axes."""
    return (axes.where(F.col("pos") == 0)
            .select(DS, "pc_id", "eigenvalue",
                    (F.col("eigenvalue") / F.col("total_variance")).alias("explained_variance")))


def variance_table(axes: DataFrame) -> DataFrame:
    """Per (dataset_name, pc_id): pc label, explained and cumulative explained variance."""
    ev = explained(axes)
    w = (Window.partitionBy(DS).orderBy("pc_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ev.select(DS, "pc_id", pc_label(F.col("pc_id")).alias("pc"), "explained_variance",
                     F.sum("explained_variance").over(w).alias("cumulative_explained_variance"))


def axis_arrays(axes: DataFrame) -> DataFrame:
    """(dataset_name, axes): the k axes of each dataset as arrays, in pc_id order."""
    per_pc = (axes.groupBy(DS, "pc_id")
              .agg(F.sort_array(F.collect_list(F.struct("pos", "loading"))).alias("pl"))
              .select(DS, "pc_id", F.transform("pl", lambda x: x["loading"]).alias("axis")))
    return (per_pc.groupBy(DS)
            .agg(F.sort_array(F.collect_list(F.struct("pc_id", "axis"))).alias("pa"))
            .select(DS, F.transform("pa", lambda x: x["axis"]).alias("axes")))


def _dot(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, z: acc + z)


def project(vectors: DataFrame, model: DataFrame, size: "SizeBound", k: int,
            centred: bool = True) -> DataFrame:
    """Scores of every matrix row on its dataset's axes.

    ``vectors``: dataset_name, ts_ms, features (and xc when centred).
    ``model``: dataset_name, axes (and mean, used when xc is absent).
    Output: dataset_name, ts_ms, scores array in pc_id order.
    """
    cols = [DS, "axes"] + (["mean"] if centred and "xc" not in vectors.columns else [])
    small = broadcast_if_small(model.select(*cols), size.vector_bytes(k + 1))
    j = vectors.join(small, DS)
    if centred:
        x = F.col("xc") if "xc" in vectors.columns else F.zip_with("features", "mean",
                                                                   lambda a, m: a - m)
    else:
        x = F.col("features")
    scores = F.transform("axes", lambda v: _dot(x, v))
    return j.select(DS, "ts_ms", scores.alias("scores"))


def scores_long(scored: DataFrame) -> DataFrame:
    """(dataset_name, pc_id, ts_ms, score) from score arrays."""
    return scored.select(DS, "ts_ms", F.posexplode("scores").alias("p", "score")).select(
        DS, (F.col("p") + 1).cast("int").alias("pc_id"), "ts_ms", "score")
