"""Jobs that write their table, and rules on single values, with expected results stated by hand."""

from __future__ import annotations

from collections import Counter

import pytest

from starling import schemas
from starling.plans import published, purchase_analytics, reports, staging
from starling.sources import files
from starling.sources.tables import read_raw
from starling.streaming import jobs
from sqlcheck import rows_of_spark

# Invented export rows for the tests.
TAGS = ("<logDate>2021-03-04</logDate><device>Mobile</device><os>{}</os><location>Texas</location>"
        "<ipAddress>192.0.2.1</ipAddress><phoneNumber>555</phoneNumber>")
RECORD = TAGS.format("Linux")


def write_exports(spark, root, reviews=(), logs=(), purchases=()):
    for name, rows in (("movie_review", reviews), ("log_reviews", logs), ("user_purchase", purchases)):
        spark.createDataFrame(list(rows), schemas.RAW_SCHEMAS[name]).write.mode("append").parquet(f"{root}/{name}.parquet")


def line(invoice, stock="A1", quantity="1", date="2021-01-05 10:00:00", price="2.5", customer="7", country="France"):
    return {"InvoiceNo": invoice, "StockCode": stock, "Description": "cup", "Quantity": quantity, "InvoiceDate": date,
            "UnitPrice": price, "CustomerID": customer, "Country": country}


@pytest.mark.parametrize("document, reason", [
    (f"<r><entry>{RECORD}</entry></r>", None),
    (f"<r><meta><a>1</a></meta><log>{RECORD}</log></r>", "missing_tag"),
    (f"<r><log>{RECORD.replace('os>', 'OS>')}</log></r>", "missing_tag"),
    (f"<r><log>{RECORD}</log></r> more", "malformed"),
    (f"<?xml version='1.0'?><r> <log>{RECORD}</log></r> <!-- end -->\n", None),
    ("<r/>", "malformed"),
    ("<r><log>", "malformed"),
    (f"<r><log>{TAGS.format('linux')}</log></r>", "unknown_os"),
    (None, "null_log"),
])
def test_which_logs_are_refused(spark, document, reason):
    row = staging.shred_logs(spark.createDataFrame([("1", document)], "id_review string, log string")).first()
    assert row.reason == reason


def test_purchase_values_followed_by_a_line_break_are_refused(spark):
    rows = [line("1"), line("2", quantity="12\n"), line("3", date="2021-01-05 10:00:00\n"), line("4", price="2.5\n"), line("5", quantity=" 3 ")]
    raw = spark.createDataFrame(rows, schemas.RAW_SCHEMAS["user_purchase"])
    assert {r.raw_InvoiceNo: r.reason for r in staging.conform_purchases(raw).collect()} == {
        "1": None, "2": "quantity", "3": "invoice_date", "4": "unit_price", "5": None}


def test_csv_keeps_text_that_looks_like_null(spark, tmp_path):
    values = ["\\N", "\\", "\\\\N", None, "", "a\\N", " x ", 'q"\n']
    df = spark.createDataFrame([(v,) for v in values], "v string")
    files.write_csv(df, f"{tmp_path}/csv")
    assert Counter(r.v for r in files.read_csv(spark, f"{tmp_path}/csv", df.schema).collect()) == Counter(values)


def test_days_inactive_do_not_depend_on_the_time_zone(spark, tmp_path):
    write_exports(spark, tmp_path, purchases=[line("1", date="2021-01-01 23:30:00"), line("2", date="2021-06-01 00:30:00", customer="8")])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Australia/Sydney"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = purchase_analytics.lapsed_customers(spark, str(tmp_path)).collect()
            assert [(r.customer_id, r.days_inactive) for r in got] == [(7, 151)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_reports_by_an_attribute_return_every_member(spark):
    reviews = spark.createDataFrame([(str(i), "u", 1) for i in range(1200)], "review_id string, user_id string, positive_review int")
    logs = spark.createDataFrame([(str(i), "Texas", "Chrome", "Mobile", f"day {i}", "Linux") for i in range(1200)],
                                 "log_id string, location string, browser string, device string, date string, os string")
    assert reports.count_reviews(reviews, logs, "date").count() == 1200


def test_tables_are_left_on_disk(spark, sf0001, tmp_path):
    for job in (published.classify_reviews, published.parse_logs, published.clean_purchases, published.dim_location,
                published.review_fact, published.customer_summary):
        target = f"{tmp_path}/{job.__name__}"
        result = job(spark, sf0001, target)
        stored = published.current(spark, target)
        if "refused" in stored.columns:
            assert stored.where("refused").count() == staging.log_rejects(spark, sf0001).count() > 0
            stored = stored.where("not refused").select(*result.columns)
        assert Counter(rows_of_spark(stored)) == Counter(rows_of_spark(result))


def test_purchase_load_replaces_the_table_and_survives_a_missing_source(spark, tmp_path):
    target = f"{tmp_path}/table"
    write_exports(spark, f"{tmp_path}/one", purchases=[line("1"), line("2", quantity="many")])
    write_exports(spark, f"{tmp_path}/two", purchases=[line("3")])
    assert [r.invoice_number for r in published.load_purchase_table(spark, f"{tmp_path}/one", target).collect()] == ["1"]
    assert [(r.raw_Quantity, r.reason) for r in published.current(spark, target).where("refused").collect()] == [("many", "quantity")]
    with pytest.raises(FileNotFoundError):
        published.load_purchase_table(spark, f"{tmp_path}/none", target)
    assert published.current(spark, target).count() == 2
    published.load_purchase_table(spark, f"{tmp_path}/two", target)
    assert [r.invoice_number for r in published.current(spark, target).collect()] == ["3"]


def test_stream_jobs_resume_and_need_their_input(spark, tmp_path):
    write_exports(spark, tmp_path, reviews=[{"cid": "1", "review_str": "good", "id_review": "1"}])
    out = f"{tmp_path}/out"
    assert jobs.stream_classify_reviews(spark, str(tmp_path), out).count() == 1
    assert jobs.stream_classify_reviews(spark, str(tmp_path), out).count() == 1
    write_exports(spark, tmp_path, reviews=[{"cid": "2", "review_str": None, "id_review": "2"}])
    assert jobs.stream_classify_reviews(spark, str(tmp_path), out).count() == 2
    with pytest.raises(FileNotFoundError):
        jobs.stream_classify_reviews(spark, f"{tmp_path}/none")


def test_raw_exports_keep_their_splits_unless_asked(spark, tmp_path):
    write_exports(spark, tmp_path, reviews=[{"cid": "1", "review_str": "x", "id_review": "1"}])
    splits = spark.read.parquet(f"{tmp_path}/movie_review.parquet").rdd.getNumPartitions()
    assert read_raw(spark, str(tmp_path), "movie_review").rdd.getNumPartitions() == splits
    assert read_raw(spark, str(tmp_path), "movie_review", partitions=7).rdd.getNumPartitions() == 7
