"""Profiles and per-series jobs: laws and brute-force checks on made-up series."""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
import pandas as pd
from tsreduce.plans import series_jobs

T1 = datetime(2026, 1, 1, tzinfo=timezone.utc)


def _brute_profile(pdf: pd.DataFrame) -> dict:
    out = {}
    for sid, g in pdf.groupby("series_id"):
        ts = np.unique(g.ts_ms.to_numpy())
        gaps = np.diff(ts)
        period = None
        if len(gaps):
            vals, counts = np.unique(gaps, return_counts=True)
            period = int(vals[counts == counts.max()].min())
        out[sid] = (int(ts.min()), int(ts.max()), period, len(ts))
    return out


def test_approx_counts_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    approx = series_jobs.approx_profile_series(spark, d).toPandas().set_index("series_id")
    exact = series_jobs.profile_series(spark, d).toPandas().set_index("series_id")
    j = approx.join(exact, rsuffix="_x")
    assert len(j) == len(exact)
    assert (j.start_ms == j.start_ms_x).all() and (j.end_ms == j.end_ms_x).all()
    assert ((j.n_points_approx - j.n_points).abs() <= 0.05 * j.n_points).all()


def test_chunks_never_decrease_and_standardized_laws(spark, data_root):
    d = f"{data_root}/sf0.01"
    ch = series_jobs.chunk_by_time(spark, d).toPandas().sort_values(["series_id", "ts_ms"])
    assert (ch.groupby("series_id").chunk.diff().dropna() >= 0).all()
    z = series_jobs.standardize_series(spark, d).toPandas()
    stats = z.groupby("series_id").value.agg(["mean", "std", "count"])
    moving = stats[stats["std"] > 0]
    assert (moving["mean"].abs() < 1e-9).all()
    pop = moving["std"] * np.sqrt((moving["count"] - 1) / moving["count"])
    assert np.allclose(pop, 1.0, atol=1e-9)


def test_count_points_bounded_by_distinct_timestamps(spark, data_root):
    d = f"{data_root}/sf0.01"
    cnt = series_jobs.count_points(spark, d).toPandas().set_index("series_id")
    prof = series_jobs.profile_series(spark, d).toPandas().set_index("series_id")
    j = cnt.join(prof, rsuffix="_p")
    assert (j.n_points <= j.n_points_p).all()
