"""Ridge regression by full-batch gradient descent, and its grid.

With the whole table in every batch, the least-squares gradient depends on
the data only through G = mean(x x^T) and b = mean(x y), where
x = [five features, 1]. One Spark aggregate (21 + 6 + 1 numbers per
feature set) therefore replaces a table scan per descent step: every fit of
the grid, at any iteration cap and step size, runs on the driver from those
numbers. The rule:

    w(0) = 0;  eta = step / sqrt(t)
    w(t) = (1 - eta * lambda) * w(t-1) - eta * (G w(t-1) - b)
    stop at the cap, or at the first t > 1 with
    ||w(t) - w(t-1)|| < 0.001 * max(||w(t)||, 1)

The bias is an ordinary weight on the constant feature, so a positive
lambda penalizes it too. Unscaled counts and prices can make the descent
overflow; such a fit is reported as diverged, with NULL coefficients.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast import FEATURES
from starcast.operators.linear import LinearModel

ITERATION_CAPS = (100, 1000, 10000)
STEP_SIZES = (0.01, 0.1, 0.5, 1.0, 5.0)
CONVERGENCE_TOL = 0.001


@dataclass(frozen=True)
class Moments:
    """G = mean(x x^T), b = mean(x y) over n rows, with x ending in the constant 1."""

    gram: np.ndarray
    xy: np.ndarray
    n: int


@dataclass(frozen=True)
class RidgeFit:
    iterations: int
    weights: tuple[float, ...] | None
    bias: float | None
    diverged: bool

    @property
    def model(self) -> LinearModel | None:
        return None if self.diverged or self.weights is None else LinearModel(self.weights, self.bias)


def _moment_exprs(tag: str, xs: Sequence[Column], y: Column) -> list[Column]:
    k = len(xs)
    out = [F.count(F.lit(1)).alias(f"{tag}_n")]
    for i in range(k):
        for j in range(i, k):
            out.append(F.avg(xs[i] * xs[j]).alias(f"{tag}_g{i}_{j}"))
        out.append(F.avg(xs[i] * y).alias(f"{tag}_b{i}"))
    return out


def moments(rows: DataFrame, feature_sets: Mapping[str, Sequence[Column]], label: str = "rating") -> dict[str, Moments]:
    """G and b for several feature sets of the same rows, in one aggregate.

    ``feature_sets`` maps a tag to the five feature columns (for example the
    raw, mean-normalized and z-scored versions); the constant 1 is appended.
    """
    y = F.col(label)
    exprs = []
    for tag, cols in feature_sets.items():
        exprs += _moment_exprs(tag, [*cols, F.lit(1.0)], y)
    row = rows.agg(*exprs).collect()[0]
    out = {}
    for tag, cols in feature_sets.items():
        k = len(cols) + 1
        n = int(row[f"{tag}_n"])
        if n == 0:
            raise ValueError("ridge regression needs at least one training row")
        g = np.zeros((k, k))
        b = np.zeros(k)
        for i in range(k):
            for j in range(i, k):
                g[i, j] = g[j, i] = row[f"{tag}_g{i}_{j}"]
            b[i] = row[f"{tag}_b{i}"]
        out[tag] = Moments(g, b, n)
    return out


def descend(m: Moments, iterations: int, step: float, reg_param: float = 0.0,
            tol: float = CONVERGENCE_TOL) -> RidgeFit:
    """Run the descent rule from w = 0 on the summary ``m``."""
    w = np.zeros(len(m.xy))
    t = 0
    with np.errstate(over="ignore", invalid="ignore"):
        for t in range(1, iterations + 1):
            eta = step / np.sqrt(t)
            nxt = (1.0 - eta * reg_param) * w - eta * (m.gram @ w - m.xy)
            if not np.all(np.isfinite(nxt)):
                return RidgeFit(t, None, None, True)
            done = t > 1 and np.linalg.norm(nxt - w) < tol * max(np.linalg.norm(nxt), 1.0)
            w = nxt
            if done:
                break
    return RidgeFit(t, tuple(float(v) for v in w[:-1]), float(w[-1]), False)


def ridge_fit(rows: DataFrame, iterations: int = 100, step: float = 0.5, reg_param: float = 0.0,
              names: Sequence[str] = FEATURES, label: str = "rating") -> RidgeFit:
    m = moments(rows, {"x": [F.col(c) for c in names]}, label)["x"]
    return descend(m, iterations, step, reg_param)


def grid(m: Moments, caps: Sequence[int] = ITERATION_CAPS, steps: Sequence[float] = STEP_SIZES,
         reg_param: float = 0.0) -> list[tuple[int, float, RidgeFit]]:
    """Every (cap, step) cell of the grid from one summary. No winner is picked."""
    return [(cap, step, descend(m, cap, step, reg_param)) for cap in caps for step in steps]


FIT_SCHEMA = "iterations int, weights array<double>, bias double, diverged boolean"


def fit_row(fit: RidgeFit) -> tuple:
    return (fit.iterations, list(fit.weights) if fit.weights is not None else None, fit.bias, fit.diverged)
