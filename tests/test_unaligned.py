"""Datasets brought onto a common grid, against a plain NumPy computation."""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
import pytest

from tests.fixtures import write_store
from tsreduce.operators import regrid
from tsreduce.operators.pca import sign_fix
from tsreduce.plans import datasets, unaligned
from tsreduce.sources.store import fresh_dir

T0 = 1_700_000_000_000


def made_up_series():
    """Made-up recordings: a common grid, holes, late starts, other steps, jitter, bad and constant values."""
    rng = np.random.default_rng(8)

    def at(times):
        return [(T0 + int(t), float(np.sin(t / 700) + rng.normal() / 5)) for t in times]

    even = {f"E{i}": at(range(0, 4000, 100)) for i in range(3)}
    holes = [p for i, p in enumerate(at(range(0, 4000, 100))) if i not in (3, 4, 5, 20)]
    bad = at(range(0, 4000, 100))
    bad[7] = (bad[7][0], float("nan"))
    return even | {"holes": holes, "bad": bad, "late": at(range(930, 3600, 100)), "coarse": at(range(50, 5000, 250)),
                   "jitter": at([t + int(rng.integers(-9, 10)) for t in range(0, 4000, 100)]),
                   "flat": [(T0 + t, 0.1) for t in range(0, 4000, 70)], "once": at([5]), "early": at(range(-9000, -8000, 100))}


DATASETS = {"even": ["E0", "E1", "E2"], "mixed": ["holes", "late", "coarse", "jitter", "bad", "E0", "E0", "flat"],
            "flat": ["flat"] * 3, "short": ["E0", "E1"], "apart": ["E0", "E1", "early"], "single": ["E0", "E1", "once"],
            "unknown": ["E0", "E1", "nowhere"]}


def expected(points, names):
    """Scores by time, from the definition of the common grid."""
    good = [np.array([(t, v) for t, v in points[n] if np.isfinite(v)]) for n in names]

    def step(p):
        gaps, counts = np.unique(np.diff(p[:, 0]), return_counts=True)
        return gaps[counts == counts.max()].min()

    grid = np.arange(max(p[0, 0] for p in good), min(p[-1, 0] for p in good) + 1, max(map(step, good)))
    x = np.column_stack([np.interp(grid - T0, p[:, 0] - T0, p[:, 1]) for p in good])
    x -= x.mean(0)
    axes = np.linalg.eigh(x.T @ x)[1][:, ::-1][:, :2]
    return grid, x @ np.column_stack([sign_fix(a) for a in axes.T])


def test_reduction_equals_numpy_on_the_common_grid(spark, monkeypatch):
    monkeypatch.setattr(regrid, "TIMES_IN_BLOCK", 3)
    points = made_up_series()
    folder = fresh_dir(spark, "unaligned")
    write_store(spark, folder, points, {}, members=[(d, i, s) for d, names in DATASETS.items() for i, s in enumerate(names)])
    found = unaligned.reduce_unaligned_datasets(spark, folder).toPandas()
    assert set(found.dataset_name) == {"even", "mixed"}
    for name, rows in found.groupby("dataset_name"):
        grid, scores = expected(points, DATASETS[name])
        table = rows.pivot(index="ts_ms", columns="pc_id", values="value")
        assert table.index.tolist() == grid.tolist()
        assert np.abs(table.to_numpy() - scores).max() < 1e-9
    same = datasets.reduce_series(spark, folder).where("dataset_name = 'even'").toPandas()
    both = same.merge(found, on=["dataset_name", "pc_id", "ts_ms"])
    assert len(both) == len(same) == 80 and np.abs(both.value_x - both.value_y).max() < 1e-9
