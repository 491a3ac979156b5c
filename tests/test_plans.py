"""Physical plans: projections stay on the JVM, scans read only what they need."""

from __future__ import annotations

from tsreduce.plans import datasets, series_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_has_no_python_step(spark, data_root):
    # The model is fitted and kept first; scoring the rows is pure JVM.
    df = datasets.pca_project_centered(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_point_scans_prune_columns(spark, data_root):
    df = series_jobs.count_points(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<series_id:string,ts_ms:bigint,value:double,loaded_at:timestamp>" in plan


def test_request_filter_reaches_the_scan(spark, data_root):
    from tsreduce.sources.tables import Tables
    from pyspark.sql import functions as F
    t = Tables(spark, f"{data_root}/sf0.001")
    plan = _plan(t.pca_requests.where(F.col("request_id") == 1))
    assert "PushedFilters: [IsNotNull(request_id), EqualTo(request_id,1)]" in plan


def test_time_bounds_reach_the_point_scan(spark, data_root):
    plan = _plan(series_jobs.read_series(spark, f"{data_root}/sf0.01"))
    assert "GreaterThanOrEqual(ts_ms," in plan and "LessThanOrEqual(ts_ms," in plan
