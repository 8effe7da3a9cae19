"""Gradient-boosted trees for two classes, held as flat numpy node arrays.

Small on purpose: it fits a bounded sample in memory and scores batches of
rows by stepping all of them down each tree at once.  A feature can be
constrained so that the score never falls (+1) or never rises (-1) as the
feature grows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Nodes of all trees in one set of arrays; a leaf is its own left and right child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of features."""
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                low = rows[every, self.feature[node]] <= self.threshold[node]
                node = np.where(low, self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit(
    rows: np.ndarray,
    labels: np.ndarray,
    constraints: list[int],
    trees: int = 60,
    depth: int = 4,
    rate: float = 0.2,
    bins: int = 64,
    penalty: float = 1.0,
    least_rows: int = 10,
) -> Trees:
    """Fit boosted trees to 0/1 ``labels``; ``constraints`` has +1, 0 or -1 per feature.

    A sample with one class only, or none, gives no trees: every row then
    scores that class's share (one half without any label).
    """
    nodes: dict[str, list] = {k: [] for k in ("feature", "threshold", "left", "right", "value")}

    def add(value: float) -> int:
        i = len(nodes["value"])
        for name, item in (("feature", 0), ("threshold", np.inf), ("left", i), ("right", i), ("value", value)):
            nodes[name].append(item)
        return i

    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(share / (1 - share)))
    roots = []
    if 0 < labels.sum() < len(labels):
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
        binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T)], axis=1)
        total = np.full(len(rows), base)

        def weight(g, h):
            return -rate * g / (h + penalty)

        def grow(here: np.ndarray, slope, curve, low: float, high: float, left_depth: int) -> int:
            """Add the subtree for the rows ``here`` with leaf values within [low, high]."""
            g, h = slope[here].sum(), curve[here].sum()
            node = add(float(np.clip(weight(g, h), low, high)))
            best = (1e-6, None)
            for f, cut in enumerate(cuts if left_depth else []):
                of = binned[here, f]
                gl = np.bincount(of, slope[here], len(cut) + 1).cumsum()[:-1]
                hl = np.bincount(of, curve[here], len(cut) + 1).cumsum()[:-1]
                nl = np.bincount(of, minlength=len(cut) + 1).cumsum()[:-1]
                vl, vr = np.clip(weight(gl, hl), low, high), np.clip(weight(g - gl, h - hl), low, high)
                gain = gl**2 / (hl + penalty) + (g - gl) ** 2 / (h - hl + penalty) - g**2 / (h + penalty)
                allowed = (nl >= least_rows) & (len(here) - nl >= least_rows)
                allowed &= constraints[f] * (vr - vl) >= 0
                gain = np.where(allowed, gain, 0)
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], (f, k, (vl[k] + vr[k]) / 2))
            if best[1] is None:
                total[here] += nodes["value"][node]
                return node
            f, k, middle = best[1]
            bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}.get(
                constraints[f], ((low, high), (low, high))
            )
            below = binned[here, f] <= k
            nodes["feature"][node], nodes["threshold"][node] = f, float(cuts[f][k])
            nodes["left"][node] = grow(here[below], slope, curve, *bounds[0], left_depth - 1)
            nodes["right"][node] = grow(here[~below], slope, curve, *bounds[1], left_depth - 1)
            return node

        for _ in range(trees):
            chance = 1 / (1 + np.exp(-total))
            roots.append(grow(np.arange(len(rows)), chance - labels, chance * (1 - chance), -np.inf, np.inf, depth))
    kinds = {"feature": np.int64, "left": np.int64, "right": np.int64}
    arrays = {k: np.array(v, kinds.get(k, np.float64)) for k, v in nodes.items()}
    return Trees(roots=np.array(roots, np.int64), base=base, depth=depth, **arrays)
