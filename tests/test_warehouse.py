"""The refresh: consistent, repeatable gold tables and reports over them."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest

from starling.plans import reports, star, warehouse
from tests.sqlcheck import rows_of_spark


@pytest.fixture(scope="module")
def refreshed(spark, sf001):
    wh = f"{tempfile.mkdtemp(prefix='wh-test-')}/warehouse"
    first = warehouse.refresh(spark, sf001, wh)
    gold1 = warehouse.current_gold(spark, wh)
    snapshot = {t: Counter(rows_of_spark(df)) for t, df in gold1.items()}
    second = warehouse.refresh(spark, sf001, wh)
    return wh, first, second, snapshot


def test_refresh_is_repeatable(spark, refreshed):
    wh, first, second, snapshot = refreshed
    assert first != second
    gold2 = warehouse.current_gold(spark, wh)
    for t, df in gold2.items():
        assert Counter(rows_of_spark(df)) == snapshot[t], t


def test_every_fact_key_resolves(spark, refreshed):
    gold = warehouse.current_gold(spark, refreshed[0])
    assert all(r.unresolved == 0 for r in warehouse.check_keys(gold).collect())


def test_reports_over_gold_equal_reports_from_raw(spark, sf001, refreshed):
    gold = warehouse.current_gold(spark, refreshed[0])
    dims = {a: gold[t] for a, (_, t, _) in warehouse.schemas.DIMENSIONS.items()}
    reviews, logs = star.review_inputs(spark, sf001)
    for by, where in [("location", {"browser": ["Chrome"]}), ("device", {"location": reports.EAST_STATES}),
                      (None, {"location": reports.THREE_STATES}),
                      ("os", {"location": reports.THREE_STATES, "os": reports.APPLE_OS})]:
        a = reports.count_reviews_in_star(gold["review"], dims, by, where)
        b = reports.count_reviews(reviews, logs, by, where)
        assert rows_of_spark(a) == rows_of_spark(b)


def test_failed_refresh_leaves_published_tables(spark, refreshed, odd):
    wh = refreshed[0]
    before = {t: df.count() for t, df in warehouse.current_gold(spark, wh).items()}
    root = tempfile.mkdtemp(prefix="wh-missing-")
    os.symlink(f"{odd}/movie_review.parquet", f"{root}/movie_review.parquet")
    with pytest.raises(FileNotFoundError):
        warehouse.refresh(spark, root, wh)
    after = {t: df.count() for t, df in warehouse.current_gold(spark, wh).items()}
    assert before == after


def test_reports_over_a_dense_key_star(spark, sf001):
    reviews, logs = star.review_inputs(spark, sf001)
    dims = {a: star.dimension(logs, a, "dense") for a in star.ATTRIBUTES}
    fact = star.build_fact(reviews, logs, dims, "dense")
    for by, where in [("location", {"browser": ["Chrome"]}), ("device", {"location": reports.WEST_STATES})]:
        a = reports.count_reviews_in_star(fact, dims, by, where, keys="dense")
        b = reports.count_reviews(reviews, logs, by, where)
        assert rows_of_spark(a) == rows_of_spark(b)
