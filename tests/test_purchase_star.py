"""The purchase star and the recommendations learnt from purchases."""

from __future__ import annotations

from collections import defaultdict

import pytest

from starling.plans import purchase_star, recommendations, staging
from starling.plans.published import current
from tests.sqlcheck import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_star_equals_sql(spark, which, request, tmp_path):
    root = request.getfixturevalue(which)
    assert_same_rows(purchase_star.purchase_star(spark, root, str(tmp_path)), duck(root), purchase_star.PURCHASE_STAR_SQL)
    for name, member in (("product", "stock_code"), ("country", "country")):
        dimension = current(spark, f"{tmp_path}/{name}")
        assert dimension.count() == dimension.select(f"{name}_id").distinct().count() == dimension.select(member).distinct().count()
        assert dimension.where(f"{member} IS NULL").count() == 0


def test_most_frequent_value(spark):
    rows = [("a", "x"), ("a", "x"), ("a", "y"), ("a", ""), ("a", ""), ("a", ""), ("b", "z"), ("b", "Z"), ("c", ""), ("d", None)]
    got = purchase_star.most_frequent(spark.createDataFrame(rows, "k string, v string"), "k", "v").collect()
    assert {r.k: r.v for r in got} == {"a": "x", "b": "Z", "c": None, "d": None}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_every_customer_gets_ten_new_products(spark, which, request):
    root = request.getfixturevalue(which)
    own = defaultdict(set)
    for r in recommendations.bought(staging.load_purchase_table(spark, root)).collect():
        own[r.customer_id].add(r.stock_code)
    codes = set().union(*own.values())
    lists = defaultdict(list)
    for r in recommendations.product_recommendations(spark, root).collect():
        lists[r.customer_id].append((r["rank"], r.stock_code, r.score))
    for customer, mine in own.items():
        found = sorted(lists.pop(customer, []))
        assert [r for r, _, _ in found] == list(range(1, min(10, len(codes - mine)) + 1))
        assert len({c for _, c, _ in found} & (codes - mine)) == len(found)
        scores = [s for _, _, s in found]
        assert scores == sorted(scores, reverse=True)
    assert not lists


def test_recommendations_follow_taste(spark):
    """Two made-up groups of customers, each with its own ten products, of which everyone lacks two."""
    pairs = [(10 * k + i, f"{'ab'[k]}{j}", 2) for k in (0, 1) for i in range(10) for j in range(10) if (i + j) % 5]
    got = recommendations.recommend(spark.createDataFrame(pairs, "customer_id int, stock_code string, lines long"), best=2)
    first = {(r.customer_id, r.stock_code[0]) for r in got.collect() if r["rank"] == 1}
    assert first == {(c, "ab"[c // 10]) for c in range(20)}
    assert recommendations.recommend(spark.createDataFrame([], "customer_id int, stock_code string, lines long")).collect() == []
