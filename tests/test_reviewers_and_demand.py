"""Linked reviewers, delays of late logs, and the demand forecast on held-out weeks."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from starling.operators.components import components
from starling.plans import customers_over_time, demand, linked_reviewers, staging
from tests.sqlcheck import assert_same_rows, duck


def with_arrivals(root: str):
    con = duck(root)
    con.sql(f"CREATE VIEW log_arrivals AS SELECT * FROM read_parquet('{root}/log_arrivals.parquet')")
    return con


def test_components_of_chains_and_hubs(spark):
    rng = random.Random(2)
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(500, i) for i in range(501, 700)]
    links = [(b, a) if rng.random() < 0.5 else (a, b) for a, b in chain + hub + chain[:5] + [(900, 901), (7, 7)]]
    rng.shuffle(links)
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 500 for i in range(500, 700)} | {900: 900, 901: 900}
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_linked_reviewers_equal_sql(spark, which, request):
    root = request.getfixturevalue(which)
    assert_same_rows(linked_reviewers.linked_reviewers(spark, root), duck(root), linked_reviewers.LINKED_REVIEWERS_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_log_delays_equal_sql(spark, which, request):
    root = request.getfixturevalue(which)
    got = customers_over_time.log_delay_days(spark, root)
    assert_same_rows(got, with_arrivals(root), customers_over_time.LOG_DELAY_DAYS_SQL)
    shares = {r.month: r.late_logs for r in customers_over_time.late_log_share(spark, root).collect() if r.late_logs}
    assert {r.month: r.late_logs for r in got.collect()} == shares


def test_forecast_beats_the_last_weeks_mean(spark, sf001, tmp_path):
    demand.weekly_units(staging.load_purchase_table(spark, sf001)).write.parquet(f"{tmp_path}/w")
    weekly = spark.read.parquet(f"{tmp_path}/w")
    split = weekly.agg(F.date_sub(F.max("week"), 28)).first()[0]
    known = weekly.where(F.col("week") <= split)
    said = demand.forecast(known)
    assert said.count() == 4 * known.select("stock_code").distinct().count()
    naive = known.where(F.col("week") > F.date_sub(F.lit(split), 28)).groupBy("stock_code").agg(F.avg("units").alias("naive"))
    errors = said.join(weekly.withColumnRenamed("units", "sold"), ["stock_code", "week"]).join(naive, "stock_code").agg(
        *[F.avg(F.abs(F.log1p(c) - F.log1p("sold"))) for c in ("units", "naive")]).first()
    assert errors[0] < errors[1]


def test_forecast_of_steady_sales(spark):
    weeks = [dt.date(2021, 1, 4) + dt.timedelta(7 * i) for i in range(60)]
    rows = [(code, w, n) for code, n in (("a", 10), ("b", 1000)) for w in weeks]
    got = demand.forecast(spark.createDataFrame(rows, "stock_code string, week date, units long")).collect()
    assert len(got) == 8 and all(abs(r.units / (10 if r.stock_code == "a" else 1000) - 1) < 0.1 for r in got)
    assert min(r.week for r in got) == weeks[-1] + dt.timedelta(7)
    assert len(demand.forecast(spark.createDataFrame(rows[:1], "stock_code string, week date, units long")).collect()) == 4
    assert demand.forecast(spark.createDataFrame([], "stock_code string, week date, units long")).collect() == []
