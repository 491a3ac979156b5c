"""Small stores built by the tests (all values are made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
from pyspark.sql import SparkSession

from tsreduce.sources.tables import SCHEMAS

T0 = 14879030000
LOADED = datetime(2026, 1, 1, tzinfo=timezone.utc)

# Four aligned series of five points.
F1_RAW = np.array([[1, 2, 3, 4, 4], [4, 5, 6, 7, 7], [7, 8, 9, 10, 10], [4, 3, 2, 1, 1]], float)


def f1_values() -> np.ndarray:
    """F1: each timestamp (column) z-scored with the population deviation."""
    x = F1_RAW.copy()
    return (x - x.mean(axis=0)) / x.std(axis=0)


def f4_values() -> np.ndarray:
    """30 random series of 50 points, seeded."""
    return np.random.RandomState(0).random_sample((30, 50)) * 5


def cells_frame(spark: SparkSession, values: np.ndarray, name: str = "d", step: int = 1000):
    """Long-form cells of a (series x time) array."""
    rows = [(name, int(i), T0 + step * int(t), float(values[i, t]))
            for i in range(values.shape[0]) for t in range(values.shape[1])]
    return spark.createDataFrame(rows, "dataset_name string, pos int, ts_ms bigint, value double")


def write_store(spark: SparkSession, folder: str, series: dict[str, list[tuple[int, float]]],
                meta: dict[str, dict[str, str]], refs: dict[str, str] | None = None,
                members: list[tuple[str, int, str]] | None = None,
                requests: list[tuple[int, str, str]] | None = None,
                tables: list[str] | None = None) -> None:
    """Write a complete folder of input tables for a small made-up store."""
    def write(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")

    write("ts_points", [(s, t, v, LOADED) for s, pts in series.items() for t, v in pts])
    write("ts_meta", [(s, k, v, "date" if k.endswith("_date") else "number", LOADED)
                      for s, kv in meta.items() for k, v in kv.items()])
    refs = refs if refs is not None else {s: f"fid_{s}" for s in series}
    write("ts_refs", [(s, f, LOADED) for s, f in refs.items()])
    members = members or []
    write("ts_members", members)
    write("ts_datasets", [(d, None, LOADED) for d in sorted({m[0] for m in members})])
    write("pca_requests", [(rid, d, p, LOADED) for rid, d, p in (requests or [])])
    write("run_log", [])
    write("stored_tables", [(t, t.title(), None, LOADED) for t in (tables or [])])


def grid_series(values: np.ndarray, step: int = 1000, start: int = T0):
    """Points and grid metadata of a (series x time) array, series named S0, S1, ..."""
    series, meta = {}, {}
    for i in range(values.shape[0]):
        sid = f"S{i}"
        series[sid] = [(start + step * t, float(values[i, t])) for t in range(values.shape[1])]
        meta[sid] = {"start_date": str(start), "end_date": str(start + step * (values.shape[1] - 1)),
                     "ref_period": str(step), "nb_points": str(values.shape[1])}
    return series, meta
