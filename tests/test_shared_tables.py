"""Reductions of the shared tables: expected values and the complete-grid check."""

from __future__ import annotations

import numpy as np
import pytest

from tsreduce.plans import shared_tables as S


def test_event_types_daily_first_day(spark, data_root):
    rows = S.reduce_event_types_daily(spark, f"{data_root}/sf0.001").toPandas()
    assert len(rows) == 60
    assert set(rows.func_id) == {"PC1", "PC2"}
    first = rows[rows.ts_ms == rows.ts_ms.min()].sort_values("pc_id")
    assert np.allclose(first.value, [-53.897975, 182.216599], atol=1e-6)
    assert (rows.ts_ms % 86_400_000 == 0).all()


def test_embedding_dimensions(spark, data_root):
    v = S.reduce_embedding_dimensions(spark, f"{data_root}/sf0.01").toPandas().sort_values("pc_id")
    assert np.allclose(v.explained_variance, [0.027579, 0.027232], atol=1e-6)
    assert list(v.pc) == ["PC_1", "PC_2"]


@pytest.mark.parametrize("job", [S.reduce_event_types_hourly, S.reduce_ship_flags_daily])
def test_incomplete_grids_raise(spark, data_root, job):
    with pytest.raises(ValueError):
        job(spark, f"{data_root}/sf0.01").collect()


def test_hourly_ratios_at_larger_scale(spark, data_root):
    v = S.reduce_event_types_hourly(spark, f"{data_root}/sf0.1").toPandas().sort_values("pc_id")
    assert np.allclose(v.explained_variance, [0.227949, 0.222929], atol=1e-6)
