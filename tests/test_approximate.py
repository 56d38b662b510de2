"""Estimates against exact answers computed by brute force on the same data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starling.plans import approximate, purchase_analytics, staging, star
from tests.conftest import data_root


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, which):
    sf001 = str(data_root() / which)
    reviews, logs = star.review_inputs(spark, sf001)
    exact = {r.location: r.n for r in star.fact_pairs(reviews, logs).groupBy("location")
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    for r in approximate.approx_reviewers_by_state(spark, sf001).collect():
        assert abs(r.reviewers - exact[r.name]) <= 0.05 * max(exact[r.name], 1)
    loaded = staging.load_purchase_table(spark, sf001)
    exact = {r.country: r.n for r in loaded.groupBy("country").agg(F.count_distinct("customer_id").alias("n")).collect()}
    for r in approximate.approx_customers_by_country(spark, sf001).collect():
        assert abs(r.customers - exact[r.country]) <= 0.05 * max(exact[r.country], 1)


def test_quantiles_within_rank_tolerance(spark, sf001):
    totals = purchase_analytics.invoice_totals(staging.load_purchase_table(spark, sf001))
    values = sorted(r.total for r in totals.where(F.col("total").isNotNull()).collect())
    n = len(values)
    for r in approximate.approx_invoice_value_quantiles(spark, sf001).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and min(abs(k - r.p * n) for k in ranks) <= 0.01 * n + 1


def test_top_stock_codes(spark, sf001):
    loaded = staging.load_purchase_table(spark, sf001)
    exact = loaded.groupBy("stock_code").count().orderBy(F.col("count").desc()).collect()
    n = loaded.count()
    got = {r.stock_code: r.lines for r in approximate.approx_top_stock_codes(spark, sf001).collect()}
    truth = {r.stock_code: r["count"] for r in exact}
    for code, est in got.items():
        assert abs(est - truth[code]) <= 0.001 * n
    twentieth = exact[19]["count"]
    for r in exact:
        if r["count"] > twentieth + 0.002 * n:
            assert r.stock_code in got
