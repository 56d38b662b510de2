"""Physical plan checks: no Python evaluation, no cartesian products, one XML parse, pruned scans."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from starling.plans import purchase_analytics, reports, review_analytics, staging, star


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


JOBS = [staging.parse_logs, staging.load_purchase_table, star.review_fact, star.customer_summary,
        reports.chrome_reviews_by_state, reports.reviews_by_state_2021, review_analytics.fact_coverage,
        review_analytics.review_counts_by_attribute, purchase_analytics.customer_activity]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plans_stay_in_the_jvm(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text


def test_one_xml_parse_per_row(spark, sf001):
    text = plan_text(staging.parse_logs(spark, sf001))
    assert text.count("from_xml(") == 1
    text = plan_text(star.review_fact(spark, sf001))
    assert text.count("from_xml(") == 1


def test_count_reports_do_not_read_review_text(spark, sf001):
    text = plan_text(reports.chrome_reviews_by_state(spark, sf001))
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert any("id_review" in s and "review_str" not in s and "log" not in s for s in scans)


def test_purchase_conversion_runs_once(spark, sf001):
    text = plan_text(staging.load_purchase_table(spark, sf001))
    assert text.count("try_make_timestamp_ntz") <= 1 or text.count("make_timestamp_ntz") == 1
