"""Models grown together equal models grown one by one; split gains add up. Data is made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from gridcast.config import BoostParams
from gridcast.operators.boosting import MIN_GAIN, Sample, best_split, boost, drawn_features, n_sampled


def grow(X, g, rows, features, depth, p):
    """One tree by plain recursion."""
    leaf = -g[rows].sum() / (rows.size + p.reg_lambda)
    splits = [(s.gain, -f, s) for f in features if (s := best_split(X[rows, f], g[rows], np.ones(rows.size), p.reg_lambda, p.min_child_weight))]
    gain, f, split = max(splits, default=(0, 0, None), key=lambda s: s[:2])
    if depth >= p.max_depth or rows.size < 2 * p.min_child_weight or gain <= MIN_GAIN:
        return leaf
    left = np.where(np.isnan(X[rows, -f]), split.default_left, X[rows, -f] < split.threshold)
    return -f, split, [grow(X, g, part, features, depth + 1, p) for part in (rows[left], rows[~left])]


def score(tree, x):
    while isinstance(tree, tuple):
        f, split, (left, right) = tree
        tree = left if (split.default_left if np.isnan(x[f]) else x[f] < split.threshold) else right
    return tree


def one_by_one(s, p):
    value, test = np.full(len(s.y), s.y.mean()), np.full(len(s.X_test), s.y.mean())
    rng = np.random.default_rng(s.seed)
    for _ in range(p.rounds):
        features = np.sort(rng.choice(s.X.shape[1], n_sampled(s.X.shape[1], p.colsample), replace=False))
        tree = grow(s.X, value - s.y, np.arange(len(s.y)), features, 0, p)
        value += p.learning_rate * np.array([score(tree, x) for x in s.X])
        test += p.learning_rate * np.array([score(tree, x) for x in s.X_test])
    return test


def samples(seed):
    rng = np.random.default_rng(seed)
    for n in (1, 2, 3, 40, 41, 90, 90, 130):
        X = rng.normal(size=(n + 3, 10)).round(rng.integers(0, 3))
        X[rng.random(X.shape) < rng.choice([0, 0.3])] = np.nan
        X[:, 4] = np.nan
        yield Sample(X[:n], np.nan_to_num(X[:n, 0]) * 50 + rng.normal(size=n), X[n:], int(rng.integers(1000)))


@pytest.mark.parametrize("p", [BoostParams(), BoostParams(rounds=5, max_depth=3, colsample=0.5, min_child_weight=4, reg_lambda=0.5)])
def test_models_together_equal_models_alone(p):
    for seed in range(5):
        many = list(samples(seed))
        for s, fit in zip(many, boost(many, p), strict=True):
            assert fit.prediction == pytest.approx(one_by_one(s, p), rel=1e-9, abs=1e-9)
            assert fit.n_splits[4] == fit.gains[4] == 0
            assert (fit.gains >= 0).all()


def test_gain_is_the_fall_of_the_objective():
    X, y = np.arange(4.0)[:, None], np.array([0.0, 0, 10, 10])
    fit = boost([Sample(X, y, X[:1], 1)], BoostParams(rounds=1, max_depth=1))[0]
    # Residuals of 5 in two leaves of 2 rows: 100 before the split, 2 * (50 - 10 ** 2 / 3) after it.
    assert fit.n_splits.tolist() == [1]
    assert fit.gains[0] == pytest.approx(100 - 2 * (50 - 100 / 3))


def test_features_are_drawn_as_if_round_by_round():
    for k, m in ((10, 2), (10, 5), (7, 1), (3, 3)):
        rngs = [np.random.default_rng(seed) for seed in range(20)]
        want = [[np.sort(rng.choice(k, m, replace=False)) for rng in rngs] for _ in range(12)]
        assert np.array_equal(drawn_features(range(20), k, m, 12), want)


def test_a_model_does_not_depend_on_those_beside_it():
    rng = np.random.default_rng(1)
    many = []
    for n in range(110, 137):
        for k in range(16):
            X = rng.normal(size=(n + 1, 10)).round(1)
            many.append(Sample(X[:n], X[:n, 0] * 5 + rng.normal(size=n), X[n:], k * 27 + n - 110))
    few = boost(many[:200], BoostParams())
    assert [f.prediction[0] for f in few] == [f.prediction[0] for f in boost(many, BoostParams())[:200]]
