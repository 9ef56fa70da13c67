"""The linear rating model with the least mean absolute error.

Rows are weighted by the inverse of their error under the last model and fitted by least squares,
again and again; small errors are smoothed by ``eps``, which shrinks from round to round. Such a
round needs only weighted sums of products, so each is one scan of the rows, which are first collapsed
into distinct ones with counts.

The rounds also prove how good the model is: the smoothed signs of the errors, made orthogonal
to the features, bound from below what any linear model can reach. They end when the best model
is within ``tolerance`` of that bound.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast import FEATURES, runtime
from starcast.operators.linear import LinearModel

TOLERANCE = 5e-4
"""How far the error may lie above the proven bound, as a share of the error."""
MOST_ROUNDS = 400
PROOF_EVERY = 4
"""Rounds between two computations of the bound, which reads the rows once more."""


@dataclass(frozen=True)
class AbsoluteFit:
    """A model, its error on ``n`` rows, and a bound that no linear model goes below."""

    n: int
    model: LinearModel
    mae: float
    bound: float


def least_absolute_fit(rows: DataFrame, names: Sequence[str] = FEATURES, label: str = "rating", tolerance: float = TOLERANCE) -> AbsoluteFit:
    """Fits ``label`` on ``names``; the rows may not be empty."""
    counted = runtime.persisted(rows.groupBy(*names, label).agg(F.count(F.lit(1)).cast("double").alias("_n")))
    try:
        return _fit(counted, list(names), label, tolerance)
    finally:
        counted.unpersist()


def _added_up(counted: DataFrame, measure: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, float]]) -> tuple[np.ndarray, float]:
    """Sums and the greatest value of what ``measure(x, y, n)`` finds in blocks of rows; ``counted`` ends in label and count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, greatest = 0.0, 0.0
        for batch in batches:
            columns = np.stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns], axis=1)
            found, top = measure(columns[:, :-2], columns[:, -2], columns[:, -1])
            sums, greatest = sums + found, max(greatest, top)
        if np.ndim(sums):
            places = np.arange(-1, len(sums), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(np.append(greatest, sums))], ["place", "value"])

    parts = counted.mapInArrow(run, "place int, value double").groupBy("place").agg(F.sum("value").alias("sum"), F.max("value").alias("top"))
    found = {r.place: r for r in parts.collect()}
    return np.array([found[i]["sum"] for i in range(len(found) - 1)]), found[-1].top


def _fit(counted: DataFrame, names: list[str], label: str, tolerance: float) -> AbsoluteFit:
    count = F.col("_n")
    spread = [f for c in names for f in (F.sum(count * F.col(c)), F.sum(count * F.col(c) * F.col(c)), F.min(c), F.max(c))]
    n, *found = counted.agg(F.sum("_n"), *spread).first()
    if not n:
        raise ValueError("a fit needs at least one row")
    moments = np.array(found, float).reshape(-1, 4)
    mean = moments[:, 0] / n
    deviation = np.sqrt(np.maximum(moments[:, 1] / n - mean**2, 0))
    scale = np.where(moments[:, 3] > moments[:, 2], np.where(deviation > 0, deviation, 1), np.inf)  # a constant feature has weight 0
    k = len(names) + 1

    def scaled(x: np.ndarray) -> np.ndarray:
        return np.concatenate([(x - mean) / scale, np.ones((len(x), 1))], axis=1)

    def lengths(errors: np.ndarray, eps: float | None) -> np.ndarray:
        return np.ones(len(errors)) if eps is None else np.sqrt(errors**2 + eps**2)

    weights, eps, best, bound = np.zeros(k), None, None, 0.0
    for turn in range(MOST_ROUNDS):

        def weighted(x: np.ndarray, y: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, float]:
            x = scaled(x)
            errors = y - x @ weights
            held = x * (times / lengths(errors, eps))[:, None]
            return np.concatenate([(held.T @ x).reshape(-1), held.T @ errors, [times @ np.abs(errors)]]), 0.0

        sums, _ = _added_up(counted, weighted)
        step = np.linalg.lstsq(sums[: k * k].reshape(k, k), sums[k * k : -1], rcond=1e-12)[0]
        mae = sums[-1] / n
        if best is None or mae < best[0]:
            best = (mae, weights.copy())
        finest = max(3 * tolerance * best[0], 1e-9)
        if best[0] < 1e-9:
            break
        if eps is not None and eps <= 1.1 * finest and turn % PROOF_EVERY == 0:

            def signed(x: np.ndarray, y: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, float]:
                # The next model's errors over this round's lengths are orthogonal to the features.
                x = scaled(x)
                errors = y - x @ weights
                signs = (errors - x @ step) / lengths(errors, eps)
                return np.array([(times * signs) @ y]), float(np.abs(signs).max(initial=0))

            (total,), greatest = _added_up(counted, signed)
            bound = max(bound, total / max(greatest, 1.0) / n)
            if best[0] - bound <= tolerance * best[0]:
                break
        weights = weights + step
        eps = 0.5 if eps is None else max(eps / 2, finest)
    mae, weights = best
    slopes = weights[:-1] / scale
    return AbsoluteFit(int(n), LinearModel.of(slopes, weights[-1] - slopes @ mean), float(mae), float(bound))
