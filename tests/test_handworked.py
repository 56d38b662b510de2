"""A small hand-worked example with known answers, plus edge cases of each rule.

All rows are made up for the test.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starling import schemas
from starling.plans import reports, staging, star


def wrap(date, device, os_name, location, ip="192.0.2.1", phone="555-0101"):
    def el(tag, v):
        return f"<{tag}/>" if v is None else f"<{tag}>{v}</{tag}>"
    return ("<reviewlog><log>" + el("logDate", date) + el("device", device) + el("os", os_name)
            + el("location", location) + el("ipAddress", ip) + el("phoneNumber", phone) + "</log></reviewlog>")


REVIEWS = [
    ("1", "a good film", "101"),
    ("1", "Good acting", "102"),
    ("2", "not good, sadly", "103"),
    ("2", None, "104"),
    ("3", "goodbye", "105"),
    ("1", "good", "106"),
    ("2", "good", "107"),
]
LOGS = [
    ("101", wrap("2021-01-01", "Computer", "Apple MacOS", "California")),
    ("102", wrap("2021-12-31", "Mobile", "Apple iOS", "New York")),
    ("103", wrap("2020-12-31", "Computer", "Microsoft Windows", "Texas")),
    ("104", wrap("2021-01-01", "Mobile", "Google Android", "Florida")),
    ("105", wrap("2022-01-01", "Tablet", "Linux", "Oregon")),
    ("107", wrap("2021-01-01", None, "Linux", "Texas")),
    ("108", wrap("2021-06-15", "Computer", "Linux", "Ohio")),
]
STAMP = "2021-03-01 08:26:00"
PURCHASES = [
    ("I1", "S1", '7" pan, steel', "6", STAMP, "2.550", "1", "France"),
    ("I1", "S2", None, "10", STAMP, "0.850", "1", "France"),
    ("C2", "S1", "return", "-1", STAMP, "2.550", "1", "France"),
    ("I3", "S3", "mug", "3", STAMP, "4.999", "2", "France"),
    ("I4", "S3", "mug", "2", STAMP, "5.000", None, "France"),
    ("I5", "S3", "mug", "1", STAMP, "9.000", "4", "France"),
]


@pytest.fixture(scope="module")
def example(spark):
    reviews = spark.createDataFrame(REVIEWS, schemas.MOVIE_REVIEW_RAW)
    logs = spark.createDataFrame(LOGS, schemas.LOG_REVIEWS_RAW)
    purchases = spark.createDataFrame(PURCHASES, schemas.USER_PURCHASE_RAW)
    r = star.review_side(staging.classify(reviews))
    lg = star.log_side(staging.accepted_logs(staging.shred_logs(logs)))
    loaded = staging.loaded_purchases(staging.conform_purchases(purchases))
    return r, lg, loaded


def rows(df):
    return [tuple(x) for x in df.collect()]


def test_flags_are_exact_substrings(spark):
    reviews = spark.createDataFrame(REVIEWS + [("9", "GOOD", "9"), ("9", "ｇｏｏｄ", "9"), ("9", "  ", "9")],
                                    schemas.MOVIE_REVIEW_RAW)
    flags = [r.positive_review for r in staging.classify(reviews).collect()]
    assert flags == [1, 0, 1, 0, 1, 1, 1, 0, 0, 0]


def test_detail_quotes_and_fill(spark, example):
    _, _, loaded = example
    details = [r.detail for r in staging.clean(loaded).collect()][:2]
    assert details == ["7&quote pan, steel", ""]


def test_dimension_sizes(example):
    _, lg, _ = example
    sizes = {a: star.dimension(lg, a).count() for a in star.ATTRIBUTES}
    assert sizes == {"device": 4, "os": 5, "date": 5, "location": 6, "browser": 3}
    devices = {r.name for r in star.dimension(lg, "device").collect()}
    assert None in devices


def test_fact_rows(example):
    r, lg, _ = example
    fact = star.build_fact(r, lg)
    assert sorted(x.review_id for x in fact.collect()) == ["101", "102", "103", "104", "105"]


@pytest.mark.parametrize("price,expected", [
    ("truncate", {("1", 10, 1, 2), ("2", 12, 1, 2)}),
    ("exact", {("1", Decimal("21.250"), 1, 2), ("2", Decimal("14.997"), 1, 2)}),
])
def test_customer_summary(example, price, expected):
    r, lg, loaded = example
    assert set(rows(star.summarise_customers(loaded, r, lg, price))) == expected


def test_reports(example):
    r, lg, _ = example
    assert rows(reports.count_reviews(r, lg, None, {"location": reports.THREE_STATES})) == [(3,)]
    q2 = reports.count_reviews(r, lg, "os", {"location": reports.THREE_STATES, "os": reports.APPLE_OS}, ranked=False)
    assert set(rows(q2)) == {("Apple MacOS", 1), ("Apple iOS", 1)}
    assert rows(reports.count_reviews(r, lg, "location", {"browser": ["Chrome"]})) == [("Florida", 1), ("Texas", 1)]
    assert rows(reports.reviews_by_state_in_year(r, lg, 2021)) == [("California", 1), ("Florida", 1), ("New York", 1)]
    assert rows(reports.count_reviews(r, lg, "device", {"location": reports.EAST_STATES})) == [("Mobile", 2)]
    assert rows(reports.count_reviews(r, lg, "device", {"location": reports.WEST_STATES})) == [("Computer", 1), ("Tablet", 1)]


def test_empty_inputs_give_zero_total(spark):
    r = star.review_side(staging.classify(spark.createDataFrame([], schemas.MOVIE_REVIEW_RAW)))
    lg = star.log_side(staging.accepted_logs(staging.shred_logs(spark.createDataFrame([], schemas.LOG_REVIEWS_RAW))))
    assert rows(reports.count_reviews(r, lg, None, {"location": reports.THREE_STATES})) == [(0,)]


def test_xml_rules(spark):
    logs = spark.createDataFrame([
        ("1", "<r><log><logDate>2021-01-01</logDate><device>A &amp; B</device><os>Linux</os><os>Apple iOS</os>"
              "<location> Texas </location><ipAddress>1</ipAddress><phoneNumber>2</phoneNumber><x>y</x></log>"
              "<log><logDate>X</logDate></log></r>"),
        ("2", "<r><log><logDate>2021-01-01</logDate><device>M</device><os>Linux</os></r>"),
        ("3", None),
        ("4", "<r><log><logDate>2021</logDate><device>M</device><os>Linux</os><location>T</location>"
              "<ipAddress>1</ipAddress></log></r>"),
        ("5", "<r><log><logDate>2021</logDate><device>M</device><os></os><location>T</location>"
              "<ipAddress>1</ipAddress><phoneNumber>2</phoneNumber></log></r>"),
        ("6", "<r><log><logDate>2021</logDate><device>M</device><os>linux</os><location>T</location>"
              "<ipAddress>1</ipAddress><phoneNumber>2</phoneNumber></log></r>"),
        ("7", "<r></r>"),
    ], schemas.LOG_REVIEWS_RAW)
    shredded = staging.shred_logs(logs)
    reasons = {r.id_review: r.reason for r in shredded.collect()}
    assert reasons == {"1": None, "2": "malformed", "3": "null_log", "4": "missing_tag",
                       "5": "unknown_os", "6": "unknown_os", "7": "malformed"}
    row = staging.accepted_logs(shredded).collect()[0]
    assert (row.device, row.os, row.location, row.browser) == ("A & B", "Apple iOS", " Texas ", "Safari")


def test_ids_compare_as_text_and_padding_trims(spark):
    reviews = spark.createDataFrame([("1", "good", "007"), ("1", "good", " 8 ")], schemas.MOVIE_REVIEW_RAW)
    logs = spark.createDataFrame([("7", wrap("2021-01-01", "M", "Linux", "Texas")),
                                  ("8", wrap("2021-01-01", "M", "Linux", "Texas  "))], schemas.LOG_REVIEWS_RAW)
    r = star.review_side(staging.classify(reviews))
    lg = star.log_side(staging.accepted_logs(staging.shred_logs(logs)))
    assert [x.review_id for x in star.build_fact(r, lg).collect()] == ["8"]
    assert rows(star.dimension(lg, "location").select("name")) == [("Texas",)]


def test_purchase_conversion_edges(spark):
    raw = spark.createDataFrame([
        ("I1", "S", "d", "80000", STAMP, "40000", "17850.0", "X"),
        ("I2", "S", "d", " 12 ", STAMP, "1.0005", None, "X"),
        ("I3", "S", "d", "12.5", STAMP, "1", None, "X"),
        ("I4", "S", "d", "1", "02/30/2021 10:00", "1", None, "X"),
        ("I5", "S", "d", "1", "2021-02-30 10:00:00", "1", None, "X"),
        ("I6", "S", "d", "1", STAMP, "100000", None, "X"),
        ("I7" * 6, "S", "d", "1", STAMP, "1", None, "X"),
        ("I8", "S", "NA", "", "", "", "", "  padded  "),
    ], schemas.USER_PURCHASE_RAW)
    conformed = staging.conform_purchases(raw)
    reasons = {r.raw_InvoiceNo: r.reason for r in conformed.collect()}
    assert reasons["I1"] is None and reasons["I2"] is None and reasons["I8"] is None
    assert reasons["I3"] == "quantity"
    assert reasons["I4"] == "invoice_date" and reasons["I5"] == "invoice_date"
    assert reasons["I6"] == "unit_price"
    assert reasons["I7" * 6] == "invoice_number"
    loaded = {r.invoice_number: r for r in staging.loaded_purchases(conformed).collect()}
    assert loaded["I1"].customer_id == 17850
    assert loaded["I2"].unit_price == Decimal("1.001") and loaded["I2"].quantity == 12
    assert loaded["I8"].detail == "NA" and loaded["I8"].quantity is None and loaded["I8"].country == "  padded  "
    spend = star.spend_per_customer(staging.loaded_purchases(conformed)).where(F.col("customer_id") == 17850)
    assert spend.collect()[0].amount_spent == 3_200_000_000


def test_unreadable_dates_are_observed(spark):
    from pyspark.sql import Observation
    # A session of its own: after an observed query, Spark 4.1 fails to
    # serialize some later ML tasks of the same session.
    spark = spark.newSession()
    reviews = spark.createDataFrame([("1", "good", "1"), ("1", "x", "2")], schemas.MOVIE_REVIEW_RAW)
    logs = spark.createDataFrame([("1", wrap("04-25-2021", "M", "Linux", "Texas")),
                                  ("2", wrap("2021-04-25", "M", "Linux", "Texas"))], schemas.LOG_REVIEWS_RAW)
    r = star.review_side(staging.classify(reviews))
    lg = star.log_side(staging.accepted_logs(staging.shred_logs(logs)))
    obs = Observation("dates")
    assert rows(reports.reviews_by_state_in_year(r, lg, 2021, obs)) == [("Texas", 1)]
    assert obs.get["unreadable_dates"] == 1


def test_fail_mode_aborts_on_a_refused_row(spark):
    logs = spark.createDataFrame([("1", wrap("2021-01-01", "M", "Linux", "Texas")), ("2", None)],
                                 schemas.LOG_REVIEWS_RAW)
    with pytest.raises(Exception, match="refused log 2"):
        staging.accepted_logs(staging.shred_logs(logs), on_error="fail").collect()
    purchases = spark.createDataFrame([("I1", "S", "d", "x", STAMP, "1", None, "X")], schemas.USER_PURCHASE_RAW)
    with pytest.raises(Exception, match="refused purchase line I1"):
        staging.loaded_purchases(staging.conform_purchases(purchases), on_error="fail").collect()
    ok = spark.createDataFrame([("1", wrap("2021-01-01", "M", "Linux", "Texas"))], schemas.LOG_REVIEWS_RAW)
    assert staging.accepted_logs(staging.shred_logs(ok), on_error="fail").count() == 1


def test_year_report_reads_another_date_layout(spark):
    reviews = spark.createDataFrame([("1", "good", "1")], schemas.MOVIE_REVIEW_RAW)
    logs = spark.createDataFrame([("1", wrap("04-25-2021", "M", "Linux", "Texas"))], schemas.LOG_REVIEWS_RAW)
    r = star.review_side(staging.classify(reviews))
    lg = star.log_side(staging.accepted_logs(staging.shred_logs(logs)))
    assert rows(reports.reviews_by_state_in_year(r, lg, 2021)) == []
    assert rows(reports.reviews_by_state_in_year(r, lg, 2021, date_format="MM-dd-yyyy")) == [("Texas", 1)]


def test_unreadable_dates_are_counted(spark):
    reviews = spark.createDataFrame([("1", "good", "1"), ("1", "x", "2"), ("2", "x", "3")], schemas.MOVIE_REVIEW_RAW)
    logs = spark.createDataFrame([("1", wrap("04-25-2021", "M", "Linux", "Texas")),
                                  ("2", wrap("2021-04-25", "M", "Linux", "Texas")),
                                  ("3", wrap("2021-02-30", "M", "Linux", "Ohio"))], schemas.LOG_REVIEWS_RAW)
    r = star.review_side(staging.classify(reviews))
    lg = star.log_side(staging.accepted_logs(staging.shred_logs(logs)))
    ranked, unreadable = reports.state_year_counts_with_unreadable(r, lg, 2021)
    assert rows(ranked) == [("Texas", 1)] and unreadable == 2
