"""DuckDB reference SQL for the jobs whose results SQL can state exactly.

Each text reads the input tables registered as views under their own names.
The PCA jobs are checked against NumPy in the tests instead.
"""

from __future__ import annotations

from tsreduce.plans import datasets, diagnostics, serve_jobs, series_jobs
from tsreduce.streaming import deliveries


def reference_sql() -> dict[str, str]:
    return {
        "eligible_datasets": datasets.ELIGIBLE_DATASETS_SQL,
        "ingest_points": series_jobs.INGEST_POINTS_SQL,
        "count_points": series_jobs.COUNT_POINTS_SQL,
        "profile_series": series_jobs.PROFILE_SERIES_SQL,
        "ingest_metadata": series_jobs.INGEST_METADATA_SQL,
        "read_metadata": series_jobs.READ_METADATA_SQL,
        "chunk_by_time": series_jobs.CHUNK_BY_TIME_SQL,
        "metadata_drift": series_jobs.METADATA_DRIFT_SQL,
        "read_series": series_jobs.READ_SERIES_SQL,
        "check_metadata": series_jobs.CHECK_METADATA_SQL,
        "check_alignment": series_jobs.CHECK_ALIGNMENT_SQL,
        "grid_completeness": series_jobs.GRID_COMPLETENESS_SQL,
        "dataset_series_list": series_jobs.DATASET_SERIES_LIST_SQL,
        "name_components": series_jobs.NAME_COMPONENTS_SQL,
        "check_name_conflicts": series_jobs.CHECK_NAME_CONFLICTS_SQL,
        "resolve_func_ids": series_jobs.RESOLVE_FUNC_IDS_SQL,
        "find_reducible_series": diagnostics.FIND_REDUCIBLE_SERIES_SQL,
        "stream_stop_restart": deliveries.DELIVERY_COUNTS_SQL,
        "validate_requests": serve_jobs.VALIDATE_REQUESTS_SQL,
    }
