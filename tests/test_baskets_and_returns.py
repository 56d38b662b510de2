"""Products bought together, and sales net of returns, against plain versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from starling import schemas
from starling.plans import baskets, returns, staging
from tests.sqlcheck import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_also_bought_equals_sql(spark, which, request):
    root = request.getfixturevalue(which)
    assert_same_rows(baskets.also_bought(spark, root), duck(root), baskets.ALSO_BOUGHT_SQL)


def test_pairs_of_large_invoices_are_all_counted(spark):
    codes = {"1": [f"p{i}" for i in range(23)], "2": ["p1", "p2"], "3": ["p5"]}
    lines = spark.createDataFrame([(i, c) for i, own in codes.items() for c in own], "invoice_number string, stock_code string")
    wanted = Counter((a, b) for own in codes.values() for a in own for b in own if a < b)
    for group in (4, 100):
        assert {(r.a, r.b): r.together for r in baskets.pair_counts(lines, group).collect()} == wanted


def stacked(rows) -> dict[tuple, list[int]]:
    """Units sold and returned per sale, by a stack of unit lots for each customer and product."""
    moves = defaultdict(lambda: defaultdict(int))
    for r in rows:
        if None in (r.customer_id, r.stock_code, r.invoice_number, r.invoice_date, r.quantity):
            continue
        cancelled = r.invoice_number.startswith("C")
        if (r.quantity < 0) == cancelled and r.quantity:
            moves[r.customer_id, r.stock_code][r.invoice_date, cancelled, r.invoice_number] += r.quantity
    result = {}
    for product, own in moves.items():
        stack = []
        for (at, cancelled, invoice), units in sorted(own.items()):
            if not cancelled:
                result[(*product, invoice, at)] = lot = [units, 0]
                stack.append(lot)
            while cancelled and units and stack:
                taken = min(-units, stack[-1][0] - stack[-1][1])
                stack[-1][1] += taken
                units += taken
                if stack[-1][0] == stack[-1][1]:
                    stack.pop()
    return result


def compare(purchases) -> None:
    got = returns.net_of_returns(purchases).collect()
    wanted = stacked(purchases.collect())
    assert {tuple(r)[:4]: [r.sold_units, r.returned_units] for r in got} == wanted
    assert len(got) == len(wanted) and any(lost for _, lost in wanted.values())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_returns_equal_a_stack(spark, which, request):
    compare(staging.load_purchase_table(spark, request.getfixturevalue(which)))


def test_returns_at_equal_times_and_beyond_what_was_sold(spark):
    rng = random.Random(4)
    raw = []
    for _ in range(3000):  # few times and many cancellations, so that ties and excess returns are common
        cancelled = rng.random() < 0.5
        number = rng.choice(["1", "2", "10", "a"])
        raw.append((("C" if cancelled else "") + number, rng.choice("AB"), "cup", str(rng.randint(1, 5) * (-1 if cancelled else 1)),
                    f"2021-01-{rng.randint(1, 9):02d} 00:00:00", "1", str(rng.randint(1, 60)), "France"))
    table = spark.createDataFrame(raw, schemas.RAW_SCHEMAS["user_purchase"])
    compare(staging.loaded_purchases(staging.conform_purchases(table)))
