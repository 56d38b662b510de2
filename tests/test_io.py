"""Sinks and sources: lossless CSV, JSON lines, landing, missing inputs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter
from decimal import Decimal

import pytest

from starling import schemas
from starling.plans import exports, staging
from starling.sources import files
from starling.sources.tables import read_raw, read_raw_csv
from tests.sqlcheck import rows_of_spark

# Values chosen to break naive CSV handling; made up for the test.
TRICKY = [
    ("A1", "s", "", 1, dt.datetime(2021, 1, 1, 8, 0, 5), Decimal("1.005"), 1, "X"),
    ("A2", "s", None, None, None, None, None, None),
    ("A3", " s ", '7" pan, "steel"', -2, dt.datetime(2021, 1, 1), Decimal("-0.500"), None, "  Y  "),
    ("A4", "s", "line one\nline two\r\nthree", 3, dt.datetime(2022, 12, 31, 23, 59, 59), Decimal("99999.999"), 7, "Ünï"),
    ("A5", "s", "\\N is text", 3, dt.datetime(2022, 12, 31), Decimal("0.000"), 7, "日本"),
    ("A5", "s", "\\N is text", 3, dt.datetime(2022, 12, 31), Decimal("0.000"), 7, "日本"),
]


STAMP_TEXT = "2021-03-01 08:26:00"


def _fresh():
    return tempfile.mkdtemp(prefix="io-test-")


def test_csv_round_trip_keeps_every_value(spark):
    df = spark.createDataFrame(TRICKY[:4] + TRICKY[5:], schemas.PURCHASE)
    path = f"{_fresh()}/csv"
    files.write_csv(df, path)
    back = files.read_csv(spark, path, schemas.PURCHASE)
    assert Counter(rows_of_spark(back)) == Counter(rows_of_spark(df))


def test_json_lines_round_trip(spark, sf001):
    loaded = staging.load_purchase_table(spark, sf001)
    path = f"{_fresh()}/export"
    exports.export_lines(loaded, path)
    lines = files.read_lines(spark, path)
    assert lines.count() == loaded.count()
    back = files.read_json_lines(spark, path, schemas.PURCHASE)
    assert Counter(rows_of_spark(back)) == Counter(rows_of_spark(loaded))
    with pytest.raises(Exception):
        exports.export_lines(loaded, path)
    exports.export_lines(loaded, path, mode="overwrite")


def test_json_lines_tricky_values(spark):
    df = spark.createDataFrame(TRICKY, schemas.PURCHASE)
    path = f"{_fresh()}/export"
    exports.export_lines(df, path)
    assert files.read_lines(spark, path).count() == len(TRICKY)
    back = files.read_json_lines(spark, path, schemas.PURCHASE)
    assert Counter(rows_of_spark(back)) == Counter(rows_of_spark(df))


def test_landing_copies_rows_and_reruns_replace(spark, odd):
    raw_layer = f"{_fresh()}/raw"
    first = {r.table_name: r.rows for r in exports.land(spark, odd, raw_layer).collect()}
    second = {r.table_name: r.rows for r in exports.land(spark, odd, raw_layer).collect()}
    for name in exports.LANDED_TABLES:
        source = read_raw(spark, odd, name)
        assert first[name] == second[name] == source.count()
        landed = spark.read.parquet(f"{raw_layer}/{name}")
        assert Counter(rows_of_spark(landed)) == Counter(rows_of_spark(source))


def test_missing_input_fails_before_writing(spark, odd):
    root = _fresh()
    os.symlink(f"{odd}/movie_review.parquet", f"{root}/movie_review.parquet")
    raw_layer = f"{_fresh()}/raw"
    with pytest.raises(FileNotFoundError):
        exports.land(spark, root, raw_layer)
    assert not os.path.exists(raw_layer)


def test_raw_csv_binds_columns_by_name(spark):
    path = f"{_fresh()}/raw_csv"
    # Made-up purchase lines whose columns arrive in another order.
    df = spark.createDataFrame(
        [("France", "17850.0", "2.55", STAMP_TEXT, "6", '7" pan, steel', "00123", "I1")],
        "Country string, CustomerID string, UnitPrice string, InvoiceDate string, Quantity string, "
        "Description string, StockCode string, InvoiceNo string")
    df.write.option("header", True).option("escape", '"').csv(path)
    raw = read_raw_csv(spark, path, "user_purchase")
    assert raw.columns == [f.name for f in schemas.USER_PURCHASE_RAW.fields]
    row = raw.collect()[0]
    assert (row.InvoiceNo, row.StockCode, row.Description, row.CustomerID) == ("I1", "00123", '7" pan, steel', "17850.0")
    loaded = staging.loaded_purchases(staging.conform_purchases(raw)).collect()[0]
    assert loaded.customer_id == 17850 and loaded.stock_code == "00123"


def test_landing_as_csv_keeps_values(spark, odd):
    raw_layer = f"{_fresh()}/raw"
    summary = {r.table_name: r.rows for r in exports.land(spark, odd, raw_layer, fmt="csv").collect()}
    for name in exports.LANDED_TABLES:
        source = read_raw(spark, odd, name)
        landed = files.read_csv(spark, f"{raw_layer}/{name}", schemas.RAW_SCHEMAS[name])
        assert summary[name] == source.count()
        assert Counter(rows_of_spark(landed)) == Counter(rows_of_spark(source))
