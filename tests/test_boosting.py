"""The grouped boosted-tree models: closed-form cases, determinism and quality."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from gridcast.config import FEATURES, BoostParams
from gridcast.operators import boosting
from gridcast.plans.forecast import fit_models


def test_stump_closed_form():
    thr, base, pred_lo = boosting.stump_predict(np.array([1.0, 2, 3, 4]), np.array([10.0, 10, 20, 20]), 1.5)
    assert thr == 2.5 and base == 15.0
    assert pred_lo == pytest.approx(14.6667, abs=1e-3)
    assert boosting.stump_predict(np.array([1.0, 2, 3, 4]), np.array([10.0, 10, 20, 20]), 3.5)[2] == pytest.approx(15.3333, abs=1e-3)
    assert boosting.stump_predict(np.array([1.0, 2, 3, 4]), np.array([10.0, 10, 20, 20]), np.nan)[2] == 15.0


def test_constant_label_from_mean_and_from_half():
    X = np.arange(9, dtype=float).reshape(9, 1)
    y = np.full(9, 1000.0)
    p, _ = boosting.boost_predict(X, y, X[:1], BoostParams(colsample=1.0), 1)
    assert p[0] == pytest.approx(1000.0)
    p, _ = boosting.boost_predict(X, y, X[:1], BoostParams(colsample=1.0, base_score=0.5), 1)
    # Each round closes 9/10 of the remaining gap: leaf = 9 * gap / (9 + 1), shrunk by 0.1.
    assert p[0] == pytest.approx(1000 - 999.5 * 0.91 ** 10, abs=1e-6)


def test_missing_values_learn_a_direction():
    x = np.array([1.0, 2.0, np.nan, np.nan, 3.0, 4.0])
    y = np.array([0.0, 0.0, 10.0, 10.0, 0.0, 0.0])
    s = boosting.best_split(x, -(y - y.mean()), np.ones(6))
    assert s is not None


def test_same_inputs_same_predictions():
    rng = np.random.default_rng(3)
    X = rng.normal(size=(60, 10))
    y = X[:, 0] * 5 + rng.normal(size=60)
    a, _ = boosting.boost_predict(X, y, X[:2], BoostParams(), 42)
    b, _ = boosting.boost_predict(X, y, X[:2], BoostParams(), 42)
    assert np.array_equal(a, b)


def test_planted_signal_beats_training_mean():
    """120 days of a daily curve with a temperature effect and seeded noise (made up for the test)."""
    rng = np.random.default_rng(7)
    days = 120
    temp = 25 + 8 * np.sin(np.arange(days) / 9.0) + rng.normal(0, 1, days)
    demand = 1000 + 40 * temp + rng.normal(0, 10, days)
    X = np.column_stack([temp] + [rng.normal(size=days) for _ in range(9)])
    train, test = slice(0, 100), slice(100, 120)
    p, _ = boosting.boost_predict(X[train], demand[train], X[test], BoostParams(rounds=100), 11)
    mae_model = np.abs(p - demand[test]).mean()
    mae_mean = np.abs(demand[train].mean() - demand[test]).mean()
    assert mae_model < mae_mean


def test_grouped_fit_cuts_the_window_per_origin(spark):
    rows = []
    for d in range(20):
        date = dt.date(2024, 1, 1) + dt.timedelta(days=d)
        feats = {f: float(d) for f in FEATURES}
        rows.append({"state": "a", "horizon": 2, "tb": 1, "date": date, **feats,
                     "label": float(d) if d < 18 else None})
    sup = spark.createDataFrame(pd.DataFrame(rows))
    origins = spark.createDataFrame(
        [("a", 2, 1, "tested", dt.date(2024, 1, 15), dt.date(2024, 1, 15), dt.date(2024, 1, 13)),
         ("a", 2, 1, "live", dt.date(2024, 1, 18), dt.date(2024, 1, 18), dt.date(2024, 1, 16)),
         ("a", 2, 2, "live", dt.date(2024, 1, 18), dt.date(2024, 1, 18), dt.date(2024, 1, 16))],
        "state string, horizon int, tb int, type string, anchor date, origin date, last_train_origin date",
    )
    got = {(r.type, r.tb): r for r in fit_models(sup, origins).collect()}
    assert got[("tested", 1)].n_train == 13 and got[("live", 1)].n_train == 16
    assert got[("tested", 1)].prediction is not None
    assert got[("live", 2)].status == "no data" and got[("live", 2)].prediction is None
