"""The three experiment phases and the full model comparison.

Each phase takes the feature table raw, mean-normalized or z-scored, splits
it 70/30 by the shared hash split, fits its model families and reports star
errors of every model in and out of sample:

* raw:    the genetic search only (ridge on unscaled features diverges);
* mean:   genetic search, the 15-cell ridge grid and the 6-depth tree sweep;
* zscore: the same three families.

That is 1 + 22 + 22 = 45 models here and 51 in the original runs, which also
counted the 6 trees on raw features; the comparison fits those too, giving
51 models and 102 report rows. All linear models of a phase are scored in
one pass and every metric of every model comes from one aggregate.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast import FEATURES, runtime
from starcast.operators import batch_scoring, genetic, metrics, ridge, scaling, split, tree
from starcast.plans import feeds
from starcast.plans.features import feature_table
from starcast.sources import tables

REPORT_KEYS = ("scaling", "model_family", "model_id", "iterations_cap", "iterations", "step_size", "max_depth", "depth", "num_nodes",
               "split")

GENE_RANGE = {"raw": 1.0, "mean": 10.0, "zscore": 10.0}


def _columns(stats, kind: str):
    if kind == "raw":
        return [F.col(c) for c in FEATURES]
    cols = scaling.mean_normalized_columns(stats) if kind == "mean" else scaling.zscore_columns(stats)
    return [cols[c] for c in FEATURES]


def phase(features: DataFrame, kind: str, stats, families=("genetic", "ridge", "tree"),
          search: genetic.GeneticSettings | genetic.RecordedSearch | None = None) -> tuple[DataFrame, list]:
    """Fit and score every model of one scaling on features with a split; returns (report, cached frames to release)."""
    cached = []
    scaled = _columns(stats, kind)
    rows = features.select("split", "rating", *[c.alias(n) for n, c in zip(FEATURES, scaled, strict=True)])
    linear_models = []
    if "genetic" in families:
        train = rows.where(F.col("split") == "train").select(*FEATURES, "rating")
        t0 = time.time()
        if isinstance(search, genetic.RecordedSearch):
            result = genetic.repeat_search(train, search, GENE_RANGE[kind])
        else:
            result = genetic.genetic_fit(train, replace(search or genetic.GeneticSettings(), gene_range=GENE_RANGE[kind]))
        tags = {"model_family": "genetic", "model_id": f"{kind}-genetic", "iterations_cap": None, "iterations": result.generations,
                "step_size": None, "max_depth": None, "fit_seconds": time.time() - t0}
        linear_models.append((tags, result.model))
    if "ridge" in families:
        t0 = time.time()
        m = ridge.moments(rows.where(F.col("split") == "train"), {"x": [F.col(c) for c in FEATURES]})["x"]
        cells = ridge.grid(m)
        per_fit = (time.time() - t0) / len(cells)
        for cap, step, fit in cells:
            tags = {"model_family": "ridge", "model_id": f"{kind}-ridge-cap{cap}-step{step}",
                    "iterations_cap": cap, "iterations": fit.iterations, "step_size": float(step), "max_depth": None, "fit_seconds": per_fit}
            linear_models.append((tags, fit.model))
    spark = features.sparkSession
    reports = []
    tag_schema = ("model_id bigint, scaling string, model_family string, model_name string, iterations_cap int, iterations int, "
                  "step_size double, max_depth int, depth int, num_nodes int, fit_seconds double")
    if linear_models:
        scored_models, tags = [], []
        for i, (t, mdl) in enumerate(linear_models):
            if mdl is None:
                scored_models.append((i, [float("nan")] * len(FEATURES), float("nan")))
            else:
                scored_models.append((i, list(mdl.weights), mdl.bias))
            tags.append((i, kind, t["model_family"], t["model_id"], t["iterations_cap"], t["iterations"], t["step_size"],
                         t["max_depth"], None, None, t["fit_seconds"]))
        sums = batch_scoring.star_metric_sums(rows, FEATURES, scored_models)
        labelled = sums.join(spark.createDataFrame(tags, tag_schema), "model_id").drop("model_id") \
            .withColumnRenamed("model_name", "model_id")
        reports.append(batch_scoring.finish(labelled, [*REPORT_KEYS, "fit_seconds"], metrics.REPORT_METRICS))
    if "tree" in families:
        assembled = runtime.persisted(tree.assemble(rows))
        cached.append(assembled)
        t0 = time.time()
        fits = tree.depth_sweep(assembled.where(F.col("split") == "train"))
        per_tree = (time.time() - t0) / len(fits)
        scored = tree.score_trees(assembled, fits, ["split", "rating"]).withColumns({
            "scaling": F.lit(kind), "model_family": F.lit("tree"),
            "model_id": F.concat(F.lit(f"{kind}-tree-depth"), F.col("max_depth").cast("string")),
            "iterations_cap": F.lit(None).cast("int"), "iterations": F.lit(None).cast("int"),
            "step_size": F.lit(None).cast("double"), "fit_seconds": F.lit(per_tree),
        })
        reports.append(metrics.evaluate(scored, [*REPORT_KEYS, "fit_seconds"]))
    return reduce(DataFrame.unionByName, reports), cached


def _run_phases(features: DataFrame, plan: dict[str, tuple], name: str,
                search: genetic.GeneticSettings | genetic.RecordedSearch | None = None) -> DataFrame:
    stats = scaling.feature_statistics(features)

    def run(kind: str) -> DataFrame:
        report, cached = phase(features, kind, stats, plan[kind], search)
        try:
            return runtime.materialize(report, f"{name}-{kind}")
        finally:
            for df in cached:
                df.unpersist()

    # Phases are independent; their Spark jobs are submitted from one driver thread each.
    with ThreadPoolExecutor(max_workers=len(plan)) as pool:
        reports = list(pool.map(run, list(plan)))
    union = reduce(DataFrame.unionByName, reports)
    return runtime.materialize(union, name)


def raw_genetic_experiment(spark: SparkSession, folder: str) -> DataFrame:
    return _run_phases(split.with_split(feature_table(spark, folder)), {"raw": ("genetic",)}, "raw_genetic_experiment")


def mean_normalized_experiment(spark: SparkSession, folder: str) -> DataFrame:
    return _run_phases(split.with_split(feature_table(spark, folder)), {"mean": ("genetic", "ridge", "tree")}, "mean_normalized_experiment")


def zscore_experiment(spark: SparkSession, folder: str) -> DataFrame:
    return _run_phases(split.with_split(feature_table(spark, folder)), {"zscore": ("genetic", "ridge", "tree")}, "zscore_experiment")


COMPARED = {"raw": ("genetic", "tree"), "mean": ("genetic", "ridge", "tree"), "zscore": ("genetic", "ridge", "tree")}
"""51 models: genetic and trees on raw features, all three families on both scalings."""


def compare_models(features: DataFrame, settings: genetic.GeneticSettings | None = None) -> DataFrame:
    return _run_phases(split.with_split(features), COMPARED, "model_comparison", settings)


def _keyed_by_settings(report: DataFrame) -> DataFrame:
    """The report with one key for every model: settings that its family lacks are 0."""
    cells = [F.coalesce(c, F.lit(0).cast(kind)).alias(c) for c, kind in (("iterations_cap", "int"), ("step_size", "double"), ("max_depth", "int"))]
    return report.select("scaling", "model_family", *cells, "split", *metrics.REPORT_METRICS)


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return compare_models(feature_table(spark, folder))


def model_comparison_from_lines(spark: SparkSession, folder: str, settings: genetic.GeneticSettings | None = None) -> DataFrame:
    """The model comparison from the two raw feeds."""
    return _keyed_by_settings(compare_models(feeds.prepare_features_from_lines(spark, folder), settings))


def model_comparison_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """The model comparison on coarse features with a recorded genetic search, so that every run gives the same errors."""
    search = genetic.recorded_search(tables.candidate_models(spark, folder), tables.load(spark, folder, "search_draws"))
    return _keyed_by_settings(_run_phases(tables.load(spark, folder, "coarse_features"), COMPARED, "model_comparison_fixed", search))


def model_comparison_from_files(spark: SparkSession, reviews_path: str, products_path: str, fail_fast: bool = True,
                                settings: genetic.GeneticSettings | None = None) -> DataFrame:
    """The model comparison straight from a review file and a product file of JSON lines."""
    return compare_models(feeds.features_from_json_files(spark, reviews_path, products_path, fail_fast), settings)


def genetic_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The evolutionary search on raw training rows: 1000 candidates, 300 generations."""
    train = split.training_rows(feature_table(spark, folder)).select(*FEATURES, "rating")
    t0 = time.time()
    result = genetic.genetic_fit(train, genetic.GeneticSettings(gene_range=GENE_RANGE["raw"]))
    seconds = time.time() - t0
    return spark.createDataFrame(
        [("raw", list(result.model.weights), result.model.bias, result.mae, result.fitness,
          result.generations, result.scans, seconds)],
        "scaling string, weights array<double>, bias double, mae double, fitness double, generations int, "
        "scans int, fit_seconds double",
    )
