"""Retention, late logs and purchases after reviews, with results worked out by hand."""

from __future__ import annotations

from collections import Counter

from small_exports import log_document, write_small_exports

from starling import schemas
from starling.plans import customers_over_time as jobs


def test_customer_retention(spark, tmp_path):
    write_small_exports(spark, str(tmp_path))
    got = {(r.cohort, r.months_since): (r.customers, r.active, r.retention) for r in jobs.customer_retention(spark, str(tmp_path)).collect()}
    # Customer 7 only returns goods after January, and customer 8 first buys in June.
    assert got == {("2021-01", 0): (1, 1, 1.0), ("2021-06", 0): (1, 1, 1.0)} | {("2021-01", k): (1, 0, 0.0) for k in range(1, 6)}


def test_late_log_share(spark, tmp_path):
    days = ["2021-01-02", "2021-01-02", "2021-01-01", "2021-02-03", "2021-01-09", "03-04-2021", "2021-02-03"]
    rows = [(10 * i, "1", log_document(day, "Mobile", "Linux", "Texas")) for i, day in enumerate(days)]
    spark.createDataFrame(rows[::-1], "arrival_no long, id_review string, log string").write.parquet(f"{tmp_path}/log_arrivals.parquet")
    got = {r.month: (r.logs, r.late_logs, r.late_share) for r in jobs.late_log_share(spark, str(tmp_path)).collect()}
    assert got == {"2021-01": (4, 2, 0.5), "2021-02": (2, 0, 0.0)}


def test_purchases_after_reviews(spark, tmp_path):
    reviews = [("7", "good", "1"), ("7", "good", "1"), ("8", "x", "2"), ("9", "x", "3")]
    logs = [(i, log_document(day, "Mobile", "Linux", "Texas")) for i, day in (("1", "2021-01-05"), ("2", "2021-03-01"), ("3", "2021-01-01"))]
    # A purchase on the day of the review does not count, and customer 9 never bought.
    bought = [("7", "2021-01-05 12:00:00"), ("7", "2021-01-08 09:00:00"), ("7", "2021-01-08 08:00:00"), ("8", "2021-02-01 00:00:00")]
    purchases = [("1", "A", "cup", "1", at, "1", who, "France") for who, at in bought]
    for name, rows in (("movie_review", reviews), ("log_reviews", logs), ("user_purchase", purchases)):
        spark.createDataFrame(rows, schemas.RAW_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    got = Counter((r.review_id, str(r.next_purchase), r.days) for r in jobs.purchases_after_reviews(spark, str(tmp_path)).collect())
    assert got == {("1", "2021-01-08 08:00:00", 3): 2, ("2", "None", None): 1}
