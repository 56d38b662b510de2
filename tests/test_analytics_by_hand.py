"""Every review and purchase analysis on exports small enough to work the results out by hand."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal as D

import pytest
from small_exports import LOGS, log_document, write_small_exports

from starling.plans import purchase_analytics as pa
from starling.plans import review_analytics as ra


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("exports"))
    write_small_exports(spark, root)
    return root


# The fact has seven rows: review 1 twice (Texas, Mobile, Linux, 4 March, positive), review 2 with two logs
# (not positive), both versions of review 3 (one positive), and review 4 without a user or a readable date.
EXPECTED = {
    ra.fact_coverage: [("review_no_log", 0), ("review_null_attribute", 1), ("log_no_review", 2)],
    ra.positive_rate_by_state: [("Texas", 4, 3, 0.75), ("Ohio", 3, 1, 1 / 3)],
    ra.positive_rate_by_browser_device: [("Firefox", "Mobile", 4, 3, 0.75), ("Safari", "Tablet", 2, 1, 0.5), ("Chrome", "Computer", 1, 0, 0.0)],
    ra.reviews_by_month: [("2021-03", 3, 2), ("2021-04", 1, 0), ("2022-01", 2, 1)],
    ra.reviews_by_state_and_month: [("Texas", "2021-03", 3, 2), ("Ohio", "2021-04", 1, 0), ("Ohio", "2022-01", 2, 1)],
    ra.reviews_per_year_by_os: [(2021, "Linux", 3), (2021, "Microsoft Windows", 1), (2022, "Apple iOS", 2)],
    ra.state_device_crosstab: [("Texas", 1, 3, 0, 0), ("Ohio", 0, 1, 2, 0)],
    ra.reviewer_activity: [("7", 4, 2, "2021-03-04", "2021-04-01"), ("8", 2, 1, "2022-01-01", "2022-01-01")],
    ra.customer_coverage: [(2, 2, 2)],
    ra.repeated_review_ids: [("1", 2, 1), ("3", 2, 2)],
    ra.reviews_with_many_logs: [("2", 2), ("6", 2)],
    ra.duplicate_log_rows: [("6", log_document(*LOGS[6][1:]), 2)],
    ra.duplicate_purchase_lines: [("1", "A1", "cup", "2", "2021-01-05 10:00:00", "2.5", "7", "France", 2)],
    pa.spend_by_country: [("France", 4, D("8.5"), 1), ("Spain", 2, D(9), 1), (None, 1, D(2), 0)],
    pa.monthly_revenue: [("2021-01", D(11), 1, 0), ("2021-02", D("-0.5"), 2, 1), ("2021-06", D(9), 1, 0)],
    pa.top_customers_by_spend: [(1, 8, D(9)), (2, 7, D("8.5"))],
    pa.top_products_by_revenue: [(1, "A1", D("9.5"), 7), (2, "C3", D(9), 1), (3, "B2", D(1), 1)],
    pa.cancellation_rate_by_country: [("France", 2, 1, 0.5), ("Spain", 2, 0, 0.0), (None, 1, 0, 0.0)],
    pa.invoice_totals_query: [("1", 3, 5, D(11)), ("C2", 1, -1, D("-2.5")), ("3", 1, 4, D(2)), ("4", 1, 1, D(9)), ("5", 1, None, None)],
    pa.invoice_size_profile: [(1, 4, 0.8), (3, 1, 0.2)],
    pa.customer_activity: [(7, "2021-01-05 10:00:00", "2021-02-01 11:00:00", 2, 4, D("8.5")), (8, "2021-06-10 10:00:00", "2021-06-10 10:00:00", 2, 2, D(9))],
    pa.lapsed_customers: [(7, "2021-02-01 11:00:00", 129)],
    pa.hourly_purchase_profile: [(10, 5, 3), (11, 1, 1)],
    pa.returns_by_product: [("A1", 1, 1)],
    pa.purchase_load_profile: [
        ("invoice_number", "string", 7, 7), ("stock_code", "string", 7, 7), ("detail", "string", 7, 7), ("quantity", "int", 6, 7),
        ("invoice_date", "timestamp", 6, 7), ("unit_price", "decimal(8,3)", 7, 7), ("customer_id", "int", 6, 7), ("country", "string", 6, 7),
    ],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_result(spark, exports, job):
    got = [tuple(str(v) if hasattr(v, "year") else v for v in row) for row in job(spark, exports).collect()]
    assert Counter(got) == Counter(EXPECTED[job])


def test_review_counts_by_attribute(spark, exports):
    rows = ra.review_counts_by_attribute(spark, exports).collect()
    assert {(r.attribute, r["name"]): r.total for r in rows} == {
        ("browser", "Firefox"): 4, ("browser", "Chrome"): 1, ("browser", "Safari"): 2,
        ("device", "Mobile"): 4, ("device", "Computer"): 1, ("device", "Tablet"): 2,
        ("os", "Linux"): 4, ("os", "Microsoft Windows"): 1, ("os", "Apple iOS"): 2,
        ("location", "Texas"): 4, ("location", "Ohio"): 3,
        ("date", "2021-03-04"): 2, ("date", "2021-03-05"): 1, ("date", "2021-04-01"): 1, ("date", "2022-01-01"): 2, ("date", "03-04-2021"): 1,
    }
