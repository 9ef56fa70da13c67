"""Star metrics of many linear models in one scan, with Arrow batches.

Scoring k models row by row as Spark expressions multiplies the rows by k
and, for a few dozen models, produces a stage too large for whole-stage code
generation. Here each task multiplies blocks of rows by the model matrix
with NumPy and emits, per model and split, the sums every metric needs
(count, unscored, out-of-range, absolute and squared error, one count per
error bin). A ``groupBy`` adds the partial sums and the metrics are derived
from them in Spark, so the rows never leave their partition and only
``models x splits x partitions`` small rows are shuffled.

Stars follow the column expression :func:`starcast.functions.stars`: clamp
to [1, 5], round half up; a NaN or NULL prediction (a NULL feature or a
diverged model's NaN coefficients) is unscored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.metrics import ERROR_BINS, ERROR_SHARE_COLUMNS

BLOCK_ROWS = 1024
_BIN_SUMS = tuple(f"c{i}" for i in range(len(ERROR_BINS)))
SUMS_SCHEMA = (
    "model_id bigint, split string, n bigint, n_unscored bigint, n_out_of_range bigint, abs_sum double, "
    "sq_sum double, " + ", ".join(f"{c} bigint" for c in _BIN_SUMS)
)


def _kernel(ids: np.ndarray, w: np.ndarray, b: np.ndarray, names: Sequence[str], label: str, group: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict[str, np.ndarray] = {}
        k = len(ids)
        for batch in batches:
            x = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64)
                                 for c in names])
            y = batch.column(label).to_numpy(zero_copy_only=False).astype(np.float64)
            # The group column has few distinct values: compare small integer codes, not strings.
            encoded = batch.column(group).dictionary_encode()
            codes = encoded.indices.to_numpy(zero_copy_only=False)
            for code, g in enumerate(encoded.dictionary.to_pylist()):
                mask = codes == code
                if not mask.any():
                    continue
                xs, ys = x[mask], y[mask]
                a = acc.setdefault(g, np.zeros((7 + len(ERROR_BINS), k)))
                for lo in range(0, len(ys), BLOCK_ROWS):
                    xb, yb = xs[lo:lo + BLOCK_ROWS], ys[lo:lo + BLOCK_ROWS]
                    with np.errstate(invalid="ignore", over="ignore"):
                        p = xb @ w.T + b
                    ok = ~np.isnan(p)
                    c = np.clip(np.where(ok, p, 1.0), 1.0, 5.0)
                    fl = np.floor(c)
                    s = fl + ((c - fl) >= 0.5)
                    d = yb[:, None] - s
                    err = np.trunc(yb + 1e-6)[:, None] - s
                    a[0] += ok.sum(axis=0)
                    a[1] += (~ok).sum(axis=0)
                    a[2] += (ok & ((err < -4) | (err > 4))).sum(axis=0)
                    a[3] += np.where(ok, np.abs(d), 0.0).sum(axis=0)
                    a[4] += np.where(ok, d * d, 0.0).sum(axis=0)
                    for j, e in enumerate(ERROR_BINS):
                        a[7 + j] += (ok & (err == e)).sum(axis=0)
        for g, a in acc.items():
            cols = [pa.array(ids), pa.array([g] * k, pa.string()),
                    pa.array(a[0].astype(np.int64)), pa.array(a[1].astype(np.int64)),
                    pa.array(a[2].astype(np.int64)), pa.array(a[3]), pa.array(a[4])]
            cols += [pa.array(a[7 + j].astype(np.int64)) for j in range(len(ERROR_BINS))]
            yield pa.RecordBatch.from_arrays(
                cols, names=["model_id", "split", "n", "n_unscored", "n_out_of_range", "abs_sum", "sq_sum",
                             *_BIN_SUMS])
    return run


def star_metric_sums(rows: DataFrame, names: Sequence[str], models: Sequence[tuple[int, Sequence[float], float]],
                     label: str = "rating", group: str = "split") -> DataFrame:
    """Per (model_id, split): the summed counts and errors of every model over ``rows``.

    ``models`` are (model_id, weights over ``names``, bias); NaN coefficients
    mark a model without usable coefficients, whose rows are all unscored.
    """
    ids = np.array([m[0] for m in models], dtype=np.int64)
    w = np.array([list(m[1]) for m in models], dtype=np.float64).reshape(len(ids), len(names))
    b = np.array([m[2] for m in models], dtype=np.float64)
    partials = rows.select(*names, label, group).mapInArrow(_kernel(ids, w, b, names, label, group), SUMS_SCHEMA)
    sums = [F.sum(c).alias(c) for c in ("n", "n_unscored", "n_out_of_range", "abs_sum", "sq_sum", *_BIN_SUMS)]
    return partials.groupBy("model_id", "split").agg(*sums)


def finish(sums: DataFrame, keys: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Metrics from summed counts: the same definitions as :func:`starcast.operators.metrics.evaluate`."""
    n = F.col("n")
    exprs = {
        "n": n.cast("bigint"),
        "n_unscored": F.col("n_unscored").cast("bigint"),
        "n_out_of_range": F.col("n_out_of_range").cast("bigint"),
        "mad": F.try_divide(F.col("abs_sum"), n),
        "rmse": F.sqrt(F.try_divide(F.col("sq_sum"), n)),
        "accuracy_pct": F.lit(100.0) * F.try_divide(F.col(_BIN_SUMS[ERROR_BINS.index(0)]), n),
    }
    for c, name in zip(_BIN_SUMS, ERROR_SHARE_COLUMNS, strict=True):
        exprs[name] = F.try_divide(F.col(c), n).cast("double")
    return sums.select(*keys, *[exprs[m].alias(m) for m in metrics])
