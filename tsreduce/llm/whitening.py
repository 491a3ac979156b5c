"""Whiten vectors: uncorrelated components of unit variance, from a rank-revealing factor.

The scatter matrix of the centred vectors is summed up by the tasks.  It is
factored by Cholesky with pivoting, which puts the directions of largest
variance first and stops where nothing is left, so constant or dependent
dimensions do no harm.  One-sided Jacobi then turns the columns of the
triangular factor until they are orthogonal: their squared norms are the
eigenvalues of the scatter matrix and their directions its eigenvectors.
Working on the factor keeps small eigenvalues to full relative precision.

Vectors hold integers (fixed-point numbers), so sums are exact and a large
offset common to all vectors costs no precision.  What reaches the driver are
sums over all vectors: two or three numbers for each pair of dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Pivots below this share of the largest one are rounding, not variance.
RANK_TOLERANCE = 1e-14
#: Columns whose cosine is below this count as orthogonal.
COSINE_TOLERANCE = 1e-15
MAX_SWEEPS = 60


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """F with F F' = a and as many columns as ``a`` has rank; the rows stay in the order of ``a``."""
    rest = np.diag(a).astype(np.float64).copy()
    least = RANK_TOLERANCE * max(rest.max(initial=0.0), 0.0)
    columns: list[np.ndarray] = []
    while len(columns) < len(a):
        pivot = int(np.argmax(rest))
        if not rest[pivot] > least:
            break
        done = np.array(columns).reshape(-1, len(a))
        column = (a[:, pivot] - done[:, pivot] @ done) / np.sqrt(rest[pivot])
        column[rest == -np.inf] = 0.0  # rows of earlier pivots: the factor is triangular in pivot order
        columns.append(column)
        rest = rest - column ** 2
        rest[pivot] = -np.inf
    return np.array(columns).reshape(-1, len(a)).T


def jacobi(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of ``factor factor'``.

    Each sweep goes through all pairs of columns in rounds of disjoint pairs,
    which are turned together.
    """
    u = factor.copy()
    n = u.shape[1]
    ring = np.arange(n + n % 2)  # an odd one out is paired with a column that doesn't exist
    for _ in range(MAX_SWEEPS):
        worst = 0.0
        for _ in range(len(ring) - 1):
            half = len(ring) // 2
            p, q = ring[:half], ring[half:][::-1]
            real = (p < n) & (q < n)
            p, q = p[real], q[real]
            x, y = u[:, p], u[:, q]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            cosine = np.abs(xy) / np.sqrt(xx * yy)
            worst = max(worst, cosine.max(initial=0.0))
            turn = cosine > COSINE_TOLERANCE
            zeta = (yy - xx) / (2 * np.where(turn, xy, 1.0))
            t = np.where(zeta >= 0, 1.0, -1.0) / (np.abs(zeta) + np.hypot(1.0, zeta))
            t = np.where(turn, t, 0.0)
            c = 1 / np.hypot(1.0, t)
            u[:, p], u[:, q] = c * (x - t * y), c * (t * x + y)
            ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])
        if worst <= COSINE_TOLERANCE * max(n, 16):
            break
    norms = np.sqrt((u * u).sum(0))
    order = np.argsort(-norms, kind="stable")
    return norms[order] ** 2, u[:, order] / norms[order]


def matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column as a matrix of 64-bit integers."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], rows: int) -> np.ndarray:
    """Sum over all vectors of ``part``, which makes a matrix of ``rows`` rows from a batch of them.

    Every task adds up its own batches; then each row of the matrix is summed over the tasks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = part(matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)),
                                              pa.array(list(total), pa.list_(pa.float64()))], names=["i", "part"])

    def add(parts: pa.Table) -> pa.Table:
        whole = np.sum([p.as_py() for p in parts["part"]], axis=0)
        return pa.table({"i": parts["i"][:1], "part": pa.array([whole], pa.list_(pa.float64()))})

    found = (vectors.select("x").mapInArrow(run, "i int, part array<double>")
             .groupBy("i").applyInArrow(add, "i int, part array<double>").collect())
    out = np.zeros((rows, len(found[0].part)))
    for row in found:
        out[row.i] = row.part
    return out


def whiten(vectors: DataFrame, n_components: int = 32, id_col: str = "vec_id",
           vector_col: str = "vector") -> DataFrame:
    """Coordinates of every vector on the leading whitened components.

    ``vector_col`` holds integers.  Returns one row for each vector and
    component: vec_id, component (from 1, by falling variance), n (vectors
    fitted on), deviation (squared distance from the mean times n squared, an
    exact integer), whitened, explained (the component's share of the whole
    variance) and identity_error (how far the covariance of all whitened
    vectors is from the identity, at its worst entry).

    Vectors that are null, empty or hold a null are left out.  Repeated rows
    count as often as they occur; null ids are kept; other columns are ignored.
    There are no more components than dimensions that vary independently, so
    equal vectors, or none, give no rows.  Vectors of different lengths are a
    ValueError, a deviation beyond 64 bits an ArithmeticException.
    """
    spark = vectors.sparkSession
    entries = F.col(vector_col).cast("array<long>")
    rows = (vectors.select(F.col(id_col).alias("vec_id"), entries.alias("x"))
            .where(F.col("x").isNotNull() & (F.size("x") > 0) & ~F.exists("x", lambda e: e.isNull())))
    schema = T.StructType([rows.schema["vec_id"], *T.StructType.fromDDL(
        "component int, n long, deviation long, whitened double, explained double, identity_error double")])

    sums = (rows.select(F.posexplode("x").alias("i", "e")).groupBy("i")
            .agg(F.count("*").alias("n"), F.sum("e").alias("total")).orderBy("i").collect())
    if not sums:
        return spark.createDataFrame([], schema)
    n, total = sums[0].n, np.array([s.total for s in sums], dtype=np.int64)
    if sums[-1].n != n:
        raise ValueError("vectors differ in length")
    whole, left = total // n, total % n  # the mean is whole + left / n

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - left / n

    def scatter(x: np.ndarray) -> np.ndarray:
        c = centred(x)
        return c.T @ c

    values, axes = jacobi(pivoted_cholesky(summed(rows, scatter, len(total))))
    share = values / values.sum()
    k = min(n_components, len(values))
    if k == 0:
        return spark.createDataFrame([], schema)
    scale = axes[:, :k] / np.sqrt(values[:k] / n)

    def gram(x: np.ndarray) -> np.ndarray:
        w = centred(x) @ scale
        # The last row holds the sums, for centring the covariance.
        return np.vstack([w.T @ w, w.sum(0)])

    sums_w = summed(rows, gram, k + 1)
    mean = sums_w[k] / n
    error = float(np.abs(sums_w[:k] / n - np.outer(mean, mean) - np.eye(k)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                w = centred(matrix(batch.column(1))) @ scale
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.FixedSizeListArray.from_arrays(pa.array(w.ravel()), k)
                     .cast(pa.list_(pa.float64()))], names=["vec_id", "x", "w"])

    projected = rows.mapInArrow(run, T.StructType([*rows.schema.fields, *T.StructType.fromDDL("w array<double>")]))
    # Built-in integer arithmetic: exact, and an error where it would overflow.
    distance = F.aggregate(F.zip_with("x", F.lit(total.tolist()).cast("array<long>"), lambda e, s: F.lit(n) * e - s),
                           F.lit(0).cast("long"), lambda a, d: a + d * d)
    shares = F.lit(share[:k].tolist())
    return (projected.select("vec_id", distance.alias("deviation"), F.posexplode("w").alias("i", "whitened"))
            .select("vec_id", (F.col("i") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("i")).alias("explained"), F.lit(error).alias("identity_error")))
