"""PCA values against NumPy: goldens, signs, centring and the variance table."""

from __future__ import annotations

import numpy as np
import pytest
from tsreduce.operators.pca import sign_fix

F1_LOADINGS = np.array([[-0.572642504, -0.505384899], [-0.258653947, 0.128185291],
                        [0.055334609, 0.761755482], [0.775961842, -0.384555874]])
F1_CENTRED = np.array([[1.101146240, -0.083807346], [0.357952511, 0.118929631],
                       [-0.232397861, 0.073948087], [-0.613350445, -0.054535186],
                       [-0.613350445, -0.054535186]])
F1_UNCENTRED = np.array([[0.888093750, 1.792007112], [0.144900020, 1.994744090],
                         [-0.445450351, 1.949762546], [-0.826402935, 1.821279273],
                         [-0.826402935, 1.821279273]])


def _axes(model, k):
    a = model.axes.toPandas().sort_values(["pc_id", "pos"])
    return a["loading"].to_numpy().reshape(k, -1).T, a


def _scores(model, centred, k):
    s = model.scores(centred).toPandas().sort_values(["pc_id", "ts_ms"])
    return s["score"].to_numpy().reshape(k, -1).T


def _numpy_pca(x: np.ndarray, k: int):
    xc = x - x.mean(axis=0)
    c = xc.T @ xc / (x.shape[0] - 1)
    w, v = np.linalg.eigh(c)
    order = np.argsort(w)[::-1][:k]
    axes = np.column_stack([sign_fix(v[:, i]) for i in order])
    return w[order], axes, w[order] / np.trace(c), xc @ axes


def test_sign_rule_largest_magnitude_positive_lowest_index_on_ties():
    assert list(sign_fix(np.array([0.1, -0.9, 0.3]))) == [-0.1, 0.9, -0.3]
    assert list(sign_fix(np.array([-0.5, 0.5]))) == [0.5, -0.5]
