"""Physical plans: no Python in the feature plan, pruned scans, pushed filters."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from starcast import runtime
from starcast.operators import features as feat
from starcast.operators import history, metrics, skew
from starcast.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(params=[feat.prepare_features])
def feature_plans(spark, sf001, monkeypatch, request):
    """Physical plans of every table that a feature job writes and of its result, without automatic broadcasts."""
    plans, write, setting = [], runtime.materialize, "spark.sql.autoBroadcastJoinThreshold"

    def record(df, name):
        plans.append(_plan(df))
        return write(df, name)

    monkeypatch.setattr(runtime, "materialize", record)
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    plans.append(_plan(request.param(tables.reviews(spark, sf001), tables.products(spark, sf001))))
    yield plans
    spark.conf.set(setting, before)


def test_feature_plans_scan_reviews_twice_and_join_reviewers_once(feature_plans):
    text = "\n".join(feature_plans)
    assert "EvalPython" not in text and "MapInArrow" not in text
    scans = re.findall(r"FileScan parquet \[([^\]]*overall[^\]]*)\]", text)
    assert len(scans) == 2 and not any("review_text" in columns or "reviewer_name" in columns for columns in scans)
    assert len(re.findall(r"SortMergeJoin \[reviewer_id", text)) == 1


@pytest.mark.parametrize("feature_plans", [history.point_in_time_features], indirect=True)
def test_history_shuffles_review_rows_once_per_key(feature_plans):
    """One exchange for the rows, three for the daily totals of busy keys and, for products, one for their listings."""
    text = "\n".join(feature_plans)
    assert len(re.findall(r"Exchange hashpartitioning\(reviewer_id", text)) == 4
    assert len(re.findall(r"Exchange hashpartitioning\(asin", text)) == 5


def test_price_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(feat.priced_products(tables.products(spark, sf001)))
    assert "PushedFilters: [IsNotNull(price), Not(EqualTo(price,-1.0))]" in plan


def test_report_is_one_aggregate(spark, sf001):
    plan = _plan(metrics.evaluation_report(tables.predictions(spark, sf001)))
    assert plan.count("HashAggregate") == 2


def test_feature_joins_salt_hot_keys(feature_plans):
    assert sum("xxhash64" in plan and "explode(" in plan for plan in feature_plans) == 2


def test_hot_keys_get_salts_by_their_share(spark):
    big = spark.range(3000).selectExpr("if(id % 3 = 0, 'hot', cast(id AS string)) AS k", "id AS v")
    small = big.groupBy("k").count()
    hot = skew.hot_keys(small, "k", "count", small.agg(F.sum("count")).scalar(), hot_share=0.01)
    assert [tuple(r) for r in hot.collect()] == [("hot", 34)]
    joined = skew.salted_join(big, small, "k", hot, spread=["v"])
    assert sorted(joined.collect()) == sorted(big.join(small, "k").collect())
