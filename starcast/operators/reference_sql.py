"""Reference SQL (DuckDB dialect) for the model-scoring jobs.

Each constant states in plain SQL what the matching job returns, over views
named after the tables; tests run them and compare.
"""

from __future__ import annotations

from starcast.operators.features import PREPARE_FEATURES_SQL, features_sql
from starcast.operators.metrics import metrics_sql
from starcast.operators.split import SPLIT_CASE_SQL

_LINEAR = ("(c.weights[1] * f.item_review_count + c.weights[2] * f.item_mean_rating + "
           "c.weights[3] * f.item_adjusted_rating + c.weights[4] * f.price + "
           "c.weights[5] * f.user_mean_rating + c.bias)")

LINEAR_PREDICT_SQL = features_sql(
    f"SELECT f.reviewer_id, f.asin, f.rating, {_LINEAR} AS prediction "
    "FROM f, candidate_models c WHERE c.model_id = 0"
)

_FITNESS = (
    f", t AS (SELECT * FROM f WHERE {SPLIT_CASE_SQL} = 'train'),\n"
    f"m AS (SELECT c.model_id, avg(abs({_LINEAR.replace('f.', 't.')} - t.rating)) AS mae\n"
    "       FROM candidate_models c LEFT JOIN t ON true GROUP BY c.model_id)\n"
)


def _with_fitness(select_sql: str) -> str:
    return "WITH f AS (" + PREPARE_FEATURES_SQL + ")" + _FITNESS + select_sql


POPULATION_FITNESS_SQL = _with_fitness(
    "SELECT model_id, mae, 1.0 / power(greatest(mae, 1e-12), 3) AS fitness FROM m"
)

BEST_CANDIDATE_SQL = _with_fitness(
    "SELECT m.model_id, c.weights, c.bias, m.mae, 1.0 / power(greatest(m.mae, 1e-12), 3) AS fitness "
    "FROM m JOIN candidate_models c USING (model_id) WHERE m.mae IS NOT NULL "
    "ORDER BY m.mae, m.model_id LIMIT 1"
)

CANDIDATE_RANKING_SQL = _with_fitness(
    "SELECT CAST(row_number() OVER (ORDER BY mae NULLS LAST, model_id) AS INTEGER) AS rank, model_id, mae, "
    "1.0 / power(greatest(mae, 1e-12), 3) AS fitness FROM m ORDER BY mae NULLS LAST, model_id LIMIT 10"
)

CANDIDATE_EVALUATION_REPORT_SQL = (
    "SELECT model_id, split, n, mad, rmse, accuracy_pct FROM ("
    + metrics_sql(
        features_sql(
            f"SELECT c.model_id, {SPLIT_CASE_SQL} AS split, f.rating, {_LINEAR} AS prediction "
            "FROM f, candidate_models c"
        ),
        "model_id, split",
    )
    + ")"
)

BIAS_CORRECTED_BASELINE_REPORT_SQL = (
    "SELECT split, n, n_unscored, mad, rmse, accuracy_pct FROM ("
    + metrics_sql(
        features_sql(f"SELECT {SPLIT_CASE_SQL} AS split, rating, item_adjusted_rating AS prediction FROM f"),
        "split",
    )
    + ")"
)


# --- ridge descent, as a recursive query -------------------------------------------------------

_FEATS = ("item_review_count", "item_mean_rating", "item_adjusted_rating", "price", "user_mean_rating")


def _scaled_rows_sql(kind: str, train_only: bool = True) -> str:
    """Rows of one scaling ('raw', 'mean' or 'zscore') as columns x0..x4, y (training rows by default)."""
    stats = ", ".join(
        f"avg({c}) AS m{i}, min({c}) AS lo{i}, max({c}) AS hi{i}, stddev_pop({c}) AS sd{i}"
        for i, c in enumerate(_FEATS)
    )
    cols = []
    for i, c in enumerate(_FEATS):
        if kind == "raw":
            cols.append(f"{c} AS x{i}")
        else:
            den = f"(hi{i} - lo{i})" if kind == "mean" else f"sd{i}"
            cols.append(f"CASE WHEN lo{i} = hi{i} THEN 0.0 ELSE ({c} - m{i}) / {den} END AS x{i}")
    where = f"WHERE {SPLIT_CASE_SQL} = 'train'" if train_only else ""
    return (
        f"SELECT reviewer_id, asin, {SPLIT_CASE_SQL} AS split, {', '.join(cols)}, rating AS y "
        f"FROM f, (SELECT {stats} FROM f) st {where}"
    )


def _moments_sql(rows_sql: str) -> str:
    xs = [f"x{i}" for i in range(5)] + ["1.0"]
    parts = []
    for i in range(6):
        for j in range(6):
            parts.append(f"avg({xs[i]} * {xs[j]}) AS g{i}{j}")
        parts.append(f"avg({xs[i]} * y) AS b{i}")
    return f"SELECT {', '.join(parts)} FROM ({rows_sql})"


def _descent_sql(cells_sql: str) -> str:
    """Recursive descent over grid cells (tag, cap, step) joined to their moments."""
    new = []
    for i in range(6):
        grad = " + ".join(f"g{i}{j} * w{j}" for j in range(6)) + f" - b{i}"
        new.append(f"w{i} - (step / sqrt(t + 1)) * ({grad}) AS n{i}")
    diff = " + ".join(f"(n{i} - w{i}) * (n{i} - w{i})" for i in range(6))
    norm = " + ".join(f"n{i} * n{i}" for i in range(6))
    finite = " AND ".join(f"isfinite(n{i})" for i in range(6))
    ws = ", ".join(f"w{i}" for i in range(6))
    ns = ", ".join(f"n{i}" for i in range(6))
    zeros = ", ".join(["CAST(0.0 AS DOUBLE)"] * 6)
    return f"""
it(tag, cap, step, t, {ws}, done, diverged) AS (
  SELECT tag, cap, CAST(step AS DOUBLE), 0, {zeros}, false, false FROM cells
  UNION ALL
  SELECT tag, cap, step, t + 1, {ns},
         (NOT ({finite})) OR (t + 1 > 1 AND sqrt({diff}) < 0.001 * greatest(sqrt({norm}), 1.0)),
         NOT ({finite})
  FROM (SELECT it.*, {', '.join(new)}, c.cap AS c_cap FROM it JOIN cells c USING (tag, cap, step)
        WHERE NOT it.done AND it.t < it.cap) s
),
last AS (SELECT * FROM it QUALIFY row_number() OVER (PARTITION BY tag, cap, step ORDER BY t DESC) = 1)
"""


def _fit_select(cols: str) -> str:
    return (
        f"SELECT {cols} CAST(t AS INTEGER) AS iterations, "
        "CASE WHEN diverged THEN NULL ELSE [w0, w1, w2, w3, w4] END AS weights, "
        "CASE WHEN diverged THEN NULL ELSE w5 END AS bias, diverged FROM last"
    )


def _ridge_single_sql(kind: str, cap: int, step: float) -> str:
    return (
        "WITH RECURSIVE f AS (" + PREPARE_FEATURES_SQL + "),\n"
        f"mom AS ({_moments_sql(_scaled_rows_sql(kind))}),\n"
        f"cells AS (SELECT 'x' AS tag, {cap} AS cap, CAST({step} AS DOUBLE) AS step, mom.* FROM mom),"
        + _descent_sql("cells") + _fit_select("")
    )


RIDGE_FIT_SQL = _ridge_single_sql("zscore", 100, 0.5)
RIDGE_RAW_FIT_SQL = _ridge_single_sql("raw", 1000, 1.0)

_GRID_CELLS = (
    "SELECT k.tag, c.cap, s.step, m.* FROM "
    "(SELECT 'mean' AS tag UNION ALL SELECT 'zscore') k, "
    "(SELECT unnest([100, 1000, 10000]) AS cap) c, "
    "(SELECT unnest([0.01, 0.1, 0.5, 1.0, 5.0]) AS step) s, "
    "(SELECT 'mean' AS mtag, * FROM mm UNION ALL SELECT 'zscore', * FROM mz) m WHERE m.mtag = k.tag"
)

RIDGE_GRID_SQL = (
    "WITH RECURSIVE f AS (" + PREPARE_FEATURES_SQL + "),\n"
    f"mm AS ({_moments_sql(_scaled_rows_sql('mean'))}),\n"
    f"mz AS ({_moments_sql(_scaled_rows_sql('zscore'))}),\n"
    f"cells AS ({_GRID_CELLS}),"
    + _descent_sql("cells")
    + _fit_select("tag AS scaling, CAST(cap AS INTEGER) AS iterations_cap, CAST(step AS DOUBLE) AS step_size,")
)

_PRED = "w0 * x0 + w1 * x1 + w2 * x2 + w3 * x3 + w4 * x4 + w5"

RIDGE_PREDICT_SQL = (
    "WITH RECURSIVE f AS (" + PREPARE_FEATURES_SQL + "),\n"
    f"mom AS ({_moments_sql(_scaled_rows_sql('zscore'))}),\n"
    "cells AS (SELECT 'x' AS tag, 100 AS cap, CAST(0.5 AS DOUBLE) AS step, mom.* FROM mom),"
    + _descent_sql("cells")
    + f", z AS ({_scaled_rows_sql('zscore', train_only=False)})\n"
    f"SELECT z.reviewer_id, z.asin, z.split, z.y AS rating, "
    f"CASE WHEN last.diverged THEN NULL ELSE {_PRED} END AS prediction FROM z, last"
)

RIDGE_GRID_REPORT_SQL = (
    "SELECT scaling, iterations_cap, step_size, split, n, n_unscored, mad, rmse, accuracy_pct FROM ("
    + metrics_sql(
        "WITH RECURSIVE f AS (" + PREPARE_FEATURES_SQL + "),\n"
        f"mm AS ({_moments_sql(_scaled_rows_sql('mean'))}),\n"
        f"mz AS ({_moments_sql(_scaled_rows_sql('zscore'))}),\n"
        f"cells AS ({_GRID_CELLS}),"
        + _descent_sql("cells")
        + f", za AS (SELECT 'mean' AS tag, * FROM ({_scaled_rows_sql('mean', train_only=False)}) "
        f"UNION ALL SELECT 'zscore', * FROM ({_scaled_rows_sql('zscore', train_only=False)}))\n"
        "SELECT last.tag AS scaling, CAST(last.cap AS INTEGER) AS iterations_cap, "
        "CAST(last.step AS DOUBLE) AS step_size, za.split, za.y AS rating, "
        f"CASE WHEN last.diverged THEN NULL ELSE {_PRED} END AS prediction "
        "FROM za JOIN last USING (tag)",
        "scaling, iterations_cap, step_size, split",
    )
    + ")"
)
