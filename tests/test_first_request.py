"""Which request the single-request jobs serve, and what they store for it."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from tests.fixtures import f4_values, grid_series, write_store
from tsreduce.plans import series_jobs
from tsreduce.sources.store import fresh_dir
from tsreduce.sources.tables import SCHEMAS

T = datetime(2026, 3, 1, tzinfo=timezone.utc)
VALUES = f4_values()[:9, :20]


def params(table, pattern):
    return json.dumps({"n_components": 2, "table_name": table, "fid_pattern": pattern})


@pytest.fixture(scope="module")
def folder(spark):
    """Made-up requests: the first breaks a rule, the next two have holes in their points."""
    series, meta = grid_series(VALUES)
    for holed in ("S0", "S3"):
        del series[holed][5]
    members = [(name, i, f"S{3 * d + i}") for d, name in enumerate("ABC") for i in range(3)]
    path = fresh_dir(spark, "first-request")
    write_store(spark, path, series, meta, members=members, tables=["old"])
    requests = [(1, "C", params("old", "N{pc_id}")), (2, "A", params("t2", "A{pc_id}")), (3, "B", params("t3", "B{pc_id}")),
                (5, "C", params("t5", "C{pc_id}")), (6, "C", params("t6", "D{pc_id}")), (7, "A", params("t7", "E{pc_id}"))]
    rows = [(i, d, p, T + timedelta(hours=i)) for i, d, p in requests]
    spark.createDataFrame(rows, SCHEMAS["pca_requests"]).write.mode("overwrite").parquet(f"{path}/pca_requests.parquet")
    listed = [(s, s.lower()) for s in ("S8", "S1", "S2")]
    lists = [(4, listed, params("t4", "L{pc_id}"), T + timedelta(hours=4)), (8, None, params("t8", "M{pc_id}"), T)]
    spark.createDataFrame(lists, SCHEMAS["list_requests"]).write.parquet(f"{path}/list_requests.parquet")
    return path


def scores(rows):
    x = VALUES[rows].T
    x = x - x.mean(0)
    values, axes = np.linalg.eigh(x.T @ x)
    axes = axes[:, ::-1][:, :2]
    axes = axes * np.sign(axes[np.abs(axes).argmax(0), range(2)])
    return x @ axes, values[::-1][:2] / values.sum()


def test_stored_tables_are_found_by_exact_name(spark, folder):
    row = series_jobs.read_table(spark, folder).collect()
    assert [(r.table_name, r.title, r.description) for r in row] == [("old", "Old", None)]
    catalog = spark.read.parquet(f"{folder}/stored_tables.parquet")
    for name in ("Old", "old ", "none"):
        with pytest.raises(series_jobs.TableNotFoundError):
            series_jobs.read_table_entry(catalog, name)
