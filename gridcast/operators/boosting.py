"""Small gradient-boosted regression trees, fitted one model per group.

The trees follow Chen and Guestrin, "XGBoost: A Scalable Tree Boosting System"
(KDD 2016) for squared error: gradients g = prediction - label, hessians 1,
exact greedy splits between distinct feature values, gain
GL^2/(HL+lambda) + GR^2/(HR+lambda) - G^2/(H+lambda), leaf weight -G/(H+lambda),
shrinkage, column sampling per tree and a learned default branch for missing
values. Models are fitted inside grouped Spark tasks, many at once, and never stored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gridcast.config import BoostParams

MIN_GAIN = 1e-6
#: Models that grow at once; their arrays then fit a processor's cache.
MODELS_TOGETHER = 128


@dataclass
class Split:
    gain: float
    feature: int
    threshold: float
    default_left: bool


def best_split(x, g, h, reg_lambda=1.0, min_child_weight=1.0, parent=None):
    """Best split of one feature; None when no valid split exists.

    Candidates are midpoints between consecutive distinct non-missing values.
    Missing values go right first, then left; ties keep the first candidate,
    i.e. the smallest threshold with missing values on the right.
    """
    miss = np.isnan(x)
    xv, gv, hv = x[~miss], g[~miss], h[~miss]
    if xv.size < 2:
        return None
    order = np.argsort(xv, kind="stable")
    xs = xv[order]
    cut = np.nonzero(xs[1:] > xs[:-1])[0]
    if cut.size == 0:
        return None
    gs = np.cumsum(gv[order])[cut]
    hs = np.cumsum(hv[order])[cut]
    G, H = g.sum(), h.sum()
    Gm, Hm = g[miss].sum(), h[miss].sum()
    base = G * G / (H + reg_lambda) if parent is None else parent
    gains, lefts = [], []
    for gl, hl, left in ((gs, hs, False), (gs + Gm, hs + Hm, True)):
        gr, hr = G - gl, H - hl
        gain = gl * gl / (hl + reg_lambda) + gr * gr / (hr + reg_lambda) - base
        ok = (hl >= min_child_weight) & (hr >= min_child_weight)
        gains.append(np.where(ok, gain, -np.inf))
        lefts.append(left)
        if Hm == 0:
            break  # no missing values: both directions are the same split
    allg = np.concatenate(gains)
    i = int(np.argmax(allg))
    if not np.isfinite(allg[i]):
        return None
    k = i % cut.size
    thr = (xs[cut[k]] + xs[cut[k] + 1]) / 2.0
    return Split(float(allg[i]), -1, float(thr), lefts[i // cut.size])


def n_sampled(p_features: int, colsample: float) -> int:
    return max(1, min(p_features, int(round(colsample * p_features))))


@dataclass
class Sample:
    """What one model is fitted on, the rows to score, and the seed that draws its features."""

    X: np.ndarray
    y: np.ndarray
    X_test: np.ndarray
    seed: int


@dataclass
class Fit:
    """Predictions after the last round and after chosen ones; splits and their gains for each feature."""

    prediction: np.ndarray
    recorded: dict[int, np.ndarray]
    n_splits: np.ndarray
    gains: np.ndarray


class _Grower:
    """Grows one tree for each of many models at once, level by level.

    Models are padded to the same number of rows; padding and rows to score
    are routed through the trees but have no weight. Each feature is sorted
    once: a node's rows keep that order, so its split comes from running sums in
    which all other rows count zero.
    """

    def __init__(self, samples: list[Sample], p: BoostParams):
        n_rows = [len(s.y) + len(s.X_test) for s in samples]
        n, k, width = len(samples), samples[0].X.shape[1], max(n_rows)
        self.p, self.rows = p, np.arange(n)
        x, self.train = np.full((n, k, width), np.nan), np.zeros((n, width))
        for row, train, s in zip(x, self.train, samples, strict=True):
            row[:, :len(s.y)], row[:, len(s.y):len(s.y) + len(s.X_test)] = s.X.T, s.X_test.T
            train[:len(s.y)] = 1.0
        # One row for each feature of each model. Known values of training rows come first.
        known = np.where(self.train[:, None] > 0, x, np.nan)
        order = np.argsort(known, axis=2, kind="stable")
        self.X = x.reshape(n * k, width)
        self.sorted = np.take_along_axis(known, order, axis=2).reshape(n * k, width)
        self.order = (order + (self.rows * width)[:, None, None]).reshape(n * k, width)
        self.cut = np.zeros(self.X.shape, bool)
        self.cut[:, :-1] = self.sorted[:, 1:] > self.sorted[:, :-1]
        self.missing = bool((np.isnan(known) & (self.train[:, None] > 0)).any())
        self.n_splits = np.zeros((n, k), np.int64)
        self.gains = np.zeros((n, k))

    def tree(self, g: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Leaf weight of every row; ``features`` are those that each model may split on."""
        n, k = self.n_splits.shape
        self.features, self.lines = features, self.rows[:, None] * k + features
        self.at, self.cuts = self.order.take(self.lines, axis=0), self.cut.take(self.lines, axis=0)
        self.g = g.take(self.at)
        node = np.zeros(g.shape, np.int64)
        with np.errstate(divide="ignore", invalid="ignore"):
            for depth in range(self.p.max_depth):
                G, H, _ = self._sums(g, node, 2 ** depth)
                right = [self._right(node == j if depth else None, G[:, j], H[:, j]) for j in range(2 ** depth)]
                if not any(r is not None for r in right):
                    break
                node, before = 2 * node, node
                for j, r in enumerate(right):
                    if r is not None:
                        node += r & (before == j) if depth else r
            G, H, place = self._sums(g, node, 2 ** self.p.max_depth)
            return (-G / (H + self.p.reg_lambda)).take(place)

    def _sums(self, g: np.ndarray, node: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sum of gradients and number of training rows in each node, and each row's place in these tables."""
        place = node + (self.rows * nodes)[:, None]
        count = lambda weights: np.bincount(place.ravel(), weights.ravel(), len(node) * nodes).reshape(-1, nodes)
        return count(g), count(self.train), place

    def _right(self, here: np.ndarray | None, G: np.ndarray, H: np.ndarray) -> np.ndarray | None:
        """Which rows the best split of a node sends to the right; None if no model splits it."""
        member = (self.train if here is None else self.train * here).take(self.at)
        gain, which, threshold, missing_left = self._best(member, G, H)
        split = (gain > MIN_GAIN) & (H >= 2 * self.p.min_child_weight)
        if not split.any():
            return None
        feature = self.features[self.rows, which]
        self.n_splits[self.rows[split], feature[split]] += 1
        self.gains[self.rows[split], feature[split]] += gain[split]
        x = self.X.take(self.lines[self.rows, which], axis=0)
        left = x < threshold[:, None]
        if self.missing:
            left |= np.isnan(x) & missing_left[:, None]
        return ~left & split[:, None]

    def _best(self, member, G, H):
        """Each model's best split of a node: gain, place of its feature, threshold, side of missing values.

        Ties go to the first feature, missing values on the right and the smallest threshold.
        """
        n, places, width = member.shape
        g, G, H, p = self.g * member, G[:, None, None], H[:, None, None], self.p
        sides = [(0.0, 0.0)]
        if self.missing:
            known = ~np.isnan(self.sorted.take(self.lines, axis=0))
            gm, hm = (np.where(known, 0.0, v).sum(axis=2, keepdims=True) for v in (g, member))
            sides, member = [*sides, (gm, hm)], member * known
        gl, hl = g.cumsum(axis=2, out=g), member.cumsum(axis=2, out=member)
        last, gains = hl[:, :, -1:] - 1, []
        for gm, hm in sides:
            left, weight = gl + gm, hl + (hm + p.reg_lambda)
            gain = left * left
            gain /= weight
            left -= G
            left *= left
            left /= np.subtract(H + 2 * p.reg_lambda, weight, out=weight)
            gain += left
            # A cut that no member precedes or follows doesn't part the node.
            valid = hl >= np.maximum(1, p.min_child_weight - hm)
            valid &= hl <= np.minimum(last, H - p.min_child_weight - hm)
            valid &= self.cuts
            gains.append(np.where(valid, gain, -np.inf))
        every = (np.concatenate(gains, axis=2) if self.missing else gains[0]).reshape(n, -1)
        best = every.argmax(axis=1)
        gain = every[self.rows, best] - (G * G / (H + p.reg_lambda))[:, 0, 0]
        which, best = np.divmod(best, width * len(sides))
        at = best % width
        line, counts = self.lines[self.rows, which], hl[self.rows, which]
        after = (counts > counts[self.rows, at][:, None]).argmax(axis=1)
        return gain, which, (self.sorted[line, at] + self.sorted[line, after]) / 2.0, best >= width


def drawn_features(seeds, k: int, m: int, rounds: int) -> np.ndarray:
    """For each round and model, which ``m`` of ``k`` features a tree may split on.

    Floyd's sampling: a model draws for all rounds in one call, and gets what
    ``Generator.choice`` without replacement gives round by round.
    """
    last = np.tile([*range(k - m, k), *range(m - 1, 0, -1)], rounds)
    draws = np.stack([np.random.default_rng(seed).integers(0, last, endpoint=True) for seed in seeds])
    found = draws.reshape(len(draws), rounds, -1)[:, :, :m].swapaxes(0, 1).copy()
    for i in range(1, m):
        found[(found[:, :, :i] == found[:, :, i:i + 1]).any(axis=2), i] = k - m + i
    return np.sort(found, axis=2)


def boost(samples: list[Sample], p: BoostParams, record_rounds=()) -> list[Fit]:
    """Fit ``p.rounds`` trees for every sample (each with at least one training row) and score its rows."""
    return [fit for i in range(0, len(samples), MODELS_TOGETHER) for fit in _boost(samples[i:i + MODELS_TOGETHER], p, record_rounds)]


def _boost(samples: list[Sample], p: BoostParams, record_rounds) -> list[Fit]:
    grower = _Grower(samples, p)
    k, m = samples[0].X.shape[1], n_sampled(samples[0].X.shape[1], p.colsample)
    y = np.zeros(grower.train.shape)
    for row, s in zip(y, samples, strict=True):
        row[:len(s.y)] = s.y
    base = [float(np.mean(s.y)) if p.base_score is None else float(p.base_score) for s in samples]
    value = np.repeat(np.array(base)[:, None], y.shape[1], axis=1)
    features = drawn_features([s.seed for s in samples], k, m, p.rounds)
    recorded = {}
    for r in range(1, p.rounds + 1):
        value = value + p.learning_rate * grower.tree((value - y) * grower.train, features[r - 1])
        if r in record_rounds:
            recorded[r] = value
    scored = lambda i, values: values[i, len(samples[i].y):len(samples[i].y) + len(samples[i].X_test)]
    return [Fit(scored(i, value), {r: scored(i, v) for r, v in recorded.items()}, grower.n_splits[i], grower.gains[i])
            for i in range(len(samples))]


def boost_predict(X, y, X_test, p: BoostParams, seed: int, record_rounds=()):
    """Fit one model on (X, y) and score ``X_test``: the last predictions and those after ``record_rounds``."""
    fit = boost([Sample(X, y, X_test, seed)], p, record_rounds)[0]
    return fit.prediction, fit.recorded


def stump_predict(x, y, x_test, learning_rate=0.1, reg_lambda=1.0):
    """One shrunken stump on a single feature, from the mean label.

    Returns (threshold, base, prediction). Every threshold between distinct
    values is a candidate and the largest gain wins, ties to the smallest
    threshold. A missing test value, or no threshold, predicts the base.
    """
    base = float(np.mean(y))
    r = y - base
    s = best_split(x, -r, np.ones_like(r), reg_lambda, 1.0, parent=0.0)
    if s is None:
        return None, base, base
    left = x < s.threshold
    leaf_l = learning_rate * r[left].sum() / (left.sum() + reg_lambda)
    leaf_r = learning_rate * r[~left].sum() / ((~left).sum() + reg_lambda)
    if x_test is None or np.isnan(x_test):
        return s.threshold, base, base
    return s.threshold, base, base + (leaf_l if x_test < s.threshold else leaf_r)
