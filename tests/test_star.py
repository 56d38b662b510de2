"""Dimensions and the fact: members, key uniqueness, resolution and stability."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starling import schemas
from starling.plans import staging, star
from tests.conftest import data_root
from tests.sqlcheck import duck, rows_of_spark, rows_of_sql

ATTRS = list(star.ATTRIBUTES)


def _inputs(spark, root):
    return star.review_inputs(spark, root)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_dimension_members_and_keys(spark, which):
    root = str(data_root() / which)
    con = duck(root)
    _, logs = _inputs(spark, root)
    for attr in ATTRS:
        dim = star.dimension(logs, attr)
        got = Counter(r.name for r in dim.collect())
        want = Counter(r[0] for r in rows_of_sql(con, f"WITH {star.FACT_ROWS_CTE} SELECT DISTINCT {attr} FROM log_side"))
        assert got == want, attr
        key = star.key_column(attr)
        assert dim.select(key).distinct().count() == dim.count()


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("keys", ["hash", "dense"])
def test_fact_resolves_to_the_same_names(spark, which, keys):
    root = str(data_root() / which)
    reviews, logs = _inputs(spark, root)
    dims = {a: star.dimension(logs, a, keys) for a in ATTRS}
    fact = star.build_fact(reviews, logs, dims, keys)
    named = fact
    for a in ATTRS:
        key = star.key_column(a)
        named = named.join(dims[a].withColumnRenamed("name", a), key, "left")
    got = Counter(rows_of_spark(named.select("review_id", "user_id", "positive_review", *ATTRS)))
    want = Counter(rows_of_sql(duck(root), f"WITH {star.FACT_ROWS_CTE} SELECT review_id, user_id, "
                                           f"positive_review, {', '.join(ATTRS)} FROM fact_rows"))
    assert got == want
    assert fact.columns == [f.name for f in schemas.REVIEW_FACT.fields]


def test_dense_keys_start_at_zero_with_null_first(spark, odd):
    _, logs = _inputs(spark, odd)
    dim = star.dimension(logs, "device", "dense").orderBy("device_id").collect()
    assert [r.device_id for r in dim] == list(range(len(dim)))
    assert dim[0].name is None


def test_keys_do_not_depend_on_partitioning(spark, sf001):
    _, logs = _inputs(spark, sf001)
    one = {r.name: r.location_id for r in star.dimension(logs.coalesce(1), "location").collect()}
    many = {r.name: r.location_id for r in star.dimension(logs.repartition(16), "location").collect()}
    dense1 = {r.name: r.location_id for r in star.dimension(logs.coalesce(1), "location", "dense").collect()}
    dense16 = {r.name: r.location_id for r in star.dimension(logs.repartition(16), "location", "dense").collect()}
    assert one == many and dense1 == dense16


def test_customer_laws(spark, sf001):
    c = star.customer_summary(spark, sf001)
    assert c.where(F.col("num_pos_reviews") > F.col("num_reviews")).count() == 0
    assert c.where(F.col("num_reviews") < 1).count() == 0
    assert c.select("customer_id").distinct().count() == c.count()


def test_log_split_is_whole(spark, odd):
    raw = staging.read_raw(spark, odd, "log_reviews")
    assert staging.parse_logs(spark, odd).count() + staging.log_rejects(spark, odd).count() == raw.count()
    purchases = staging.read_raw(spark, odd, "user_purchase")
    assert (staging.load_purchase_table(spark, odd).count() + staging.purchase_rejects(spark, odd).count()
            == purchases.count())
