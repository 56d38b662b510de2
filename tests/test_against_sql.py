"""Each job against an independent DuckDB statement of its result, on the whole tables.

Runs on sf0.01 and on the odd tables (NULLs, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from starling.plans import purchase_analytics as pa
from starling.plans import reports, staging, star
from starling.plans import review_analytics as ra
from tests.sqlcheck import assert_same_rows, duck

CASES = [
    (staging.classify_reviews, staging.CLASSIFY_REVIEWS_SQL, False),
    (staging.parse_logs, staging.PARSE_LOGS_SQL, False),
    (staging.log_rejects, staging.LOG_REJECTS_SQL, False),
    (staging.load_purchase_table, staging.LOAD_PURCHASE_TABLE_SQL, False),
    (staging.purchase_rejects, staging.PURCHASE_REJECTS_SQL, False),
    (staging.clean_purchases, staging.CLEAN_PURCHASES_SQL, False),
    (star.customer_summary, star.CUSTOMER_SUMMARY_SQL, False),
    (star.customer_summary_exact, star.CUSTOMER_SUMMARY_EXACT_SQL, False),
    (reports.reviews_in_three_states, reports.REVIEWS_IN_THREE_STATES_SQL, False),
    (reports.apple_reviews_by_os, reports.APPLE_REVIEWS_BY_OS_SQL, False),
    (reports.chrome_reviews_by_state, reports.CHROME_REVIEWS_BY_STATE_SQL, True),
    (reports.reviews_by_state_2021, reports.REVIEWS_BY_STATE_2021_SQL, True),
    (reports.devices_east, reports.DEVICES_EAST_SQL, True),
    (reports.devices_west, reports.DEVICES_WEST_SQL, True),
    (ra.fact_coverage, ra.FACT_COVERAGE_SQL, False),
    (ra.review_counts_by_attribute, ra.REVIEW_COUNTS_BY_ATTRIBUTE_SQL, False),
    (ra.positive_rate_by_state, ra.POSITIVE_RATE_BY_STATE_SQL, False),
    (ra.positive_rate_by_browser_device, ra.POSITIVE_RATE_BY_BROWSER_DEVICE_SQL, False),
    (ra.reviews_by_month, ra.REVIEWS_BY_MONTH_SQL, False),
    (ra.reviews_per_year_by_os, ra.REVIEWS_PER_YEAR_BY_OS_SQL, False),
    (ra.reviews_by_state_and_month, ra.REVIEWS_BY_STATE_AND_MONTH_SQL, False),
    (ra.state_device_crosstab, ra.STATE_DEVICE_CROSSTAB_SQL, False),
    (ra.reviewer_activity, ra.REVIEWER_ACTIVITY_SQL, False),
    (ra.customer_coverage, ra.CUSTOMER_COVERAGE_SQL, False),
    (ra.repeated_review_ids, ra.REPEATED_REVIEW_IDS_SQL, False),
    (ra.reviews_with_many_logs, ra.REVIEWS_WITH_MANY_LOGS_SQL, False),
    (ra.duplicate_log_rows, ra.DUPLICATE_LOG_ROWS_SQL, False),
    (ra.duplicate_purchase_lines, ra.DUPLICATE_PURCHASE_LINES_SQL, False),
    (pa.spend_by_country, pa.SPEND_BY_COUNTRY_SQL, False),
    (pa.monthly_revenue, pa.MONTHLY_REVENUE_SQL, False),
    (pa.top_customers_by_spend, pa.TOP_CUSTOMERS_BY_SPEND_SQL, True),
    (pa.top_products_by_revenue, pa.TOP_PRODUCTS_BY_REVENUE_SQL, True),
    (pa.cancellation_rate_by_country, pa.CANCELLATION_RATE_BY_COUNTRY_SQL, False),
    (pa.invoice_totals_query, pa.INVOICE_TOTALS_SQL, False),
    (pa.customer_activity, pa.CUSTOMER_ACTIVITY_SQL, False),
    (pa.invoice_size_profile, pa.INVOICE_SIZE_PROFILE_SQL, False),
    (pa.hourly_purchase_profile, pa.HOURLY_PURCHASE_PROFILE_SQL, False),
    (pa.lapsed_customers, pa.LAPSED_CUSTOMERS_SQL, False),
    (pa.returns_by_product, pa.RETURNS_BY_PRODUCT_SQL, False),
    (pa.purchase_load_profile, pa.PURCHASE_LOAD_PROFILE_SQL, False),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, which, job, sql, ordered):
    from tests.conftest import data_root
    root = str(data_root() / which)
    assert_same_rows(job(spark, root), duck(root), sql, ordered=ordered)
