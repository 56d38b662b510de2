"""Changes between two exports, country histories and revenue subtotals."""

from __future__ import annotations

from collections import Counter

import pytest

from starling import schemas
from starling.plans import country_history, refresh_changes, rollup, staging
from starling.sources.tables import read_parquet_table
from tests.sqlcheck import assert_same_rows, duck, rows_of_spark
from tests.test_plans import plan_text


def with_next(root: str):
    con = duck(root)
    con.sql(f"CREATE VIEW user_purchase_next AS SELECT * FROM read_parquet('{root}/user_purchase_next.parquet')")
    return con


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_changes_equal_sql_and_bring_the_table_up_to_date(spark, which, request, tmp_path):
    root = request.getfixturevalue(which)
    assert_same_rows(refresh_changes.purchase_refresh_changes(spark, root, str(tmp_path)), with_next(root), refresh_changes.PURCHASE_REFRESH_CHANGES_SQL)
    export = read_parquet_table(spark, root, "user_purchase_next")
    wanted = Counter(rows_of_spark(staging.loaded_purchases(staging.conform_purchases(export))))
    assert Counter(rows_of_spark(refresh_changes.stored_purchases(spark, str(tmp_path)))) == wanted
    assert refresh_changes.refresh(spark, str(tmp_path), export).count() == 0
    assert Counter(rows_of_spark(refresh_changes.stored_purchases(spark, str(tmp_path)))) == wanted


def export_of(spark, *lines: tuple):
    """A made-up export with these invoices, stock codes and descriptions."""
    rest = ("1", "2024-01-02 03:04:05", "1.5", None, "France")
    return spark.createDataFrame([line + rest for line in lines], schemas.RAW_SCHEMAS["user_purchase"])


def test_first_load_and_refresh_of_repeated_and_null_lines(spark, tmp_path):
    def changes(*lines: tuple) -> Counter:
        result = refresh_changes.refresh(spark, str(tmp_path), export_of(spark, *lines))
        return Counter(rows_of_spark(result.select("invoice_number", "stock_code", "detail", "before", "after", "change")))

    nameless, pen = (None, None, "a"), ("1", "A", None)
    assert changes(nameless, nameless, pen) == Counter([(*nameless, 0, 2, "added"), ("1", "A", "", 0, 1, "added")])
    assert changes(nameless, (None, None, "b")) == Counter([(*nameless, 2, 1, "changed"), (None, None, "b", 0, 1, "changed"), ("1", "A", "", 1, 0, "removed")])
    assert changes() == Counter([(*nameless, 1, 0, "removed"), (None, None, "b", 1, 0, "removed")])


def test_only_differing_lines_are_matched_by_invoice(spark):
    loaded = staging.loaded_purchases(staging.conform_purchases(export_of(spark, ("1", "A", "a"), ("1", "B", "b"))))
    copies = loaded.selectExpr("*", "1L AS copies")
    changed = refresh_changes.compare(copies.where("stock_code = 'A'"), copies)
    assert "Union" not in plan_text(changed)  # both inputs are grouped once, before the match
    assert rows_of_spark(changed.select("stock_code", "before", "after", "change")) == [("B", 0, 1, "added")]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_country_history_equals_sql(spark, which, request):
    root = request.getfixturevalue(which)
    assert_same_rows(country_history.customer_country_history(spark, root), with_next(root), country_history.CUSTOMER_COUNTRY_HISTORY_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rollup_equals_sql(spark, which, request):
    root = request.getfixturevalue(which)
    assert_same_rows(rollup.revenue_rollup(spark, root), duck(root), rollup.REVENUE_ROLLUP_SQL)
