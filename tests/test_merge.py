"""Incremental merges: batch after batch equals the whole, and retries change nothing."""

from __future__ import annotations

import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starling.plans import star
from starling.sources.tables import read_raw
from starling.streaming import batches, merge
from tests.small_exports import write_small_exports
from tests.sqlcheck import rows_of_spark
from tests.test_plans import plan_text

BATCHES = 3


def _slices(df, k=BATCHES):
    """Consecutive slices by scan position (the test's own arrival order)."""
    pos = df.withColumn("_pos", F.monotonically_increasing_id())
    n = pos.count()
    ordered = pos.withColumn("_rank", F.percent_rank().over(Window.orderBy("_pos")))
    return [ordered.where((F.col("_rank") >= i / k) & ((F.col("_rank") < (i + 1) / k) | F.lit(i == k - 1)))
            .drop("_pos", "_rank") for i in range(k)] if n else [df] * k


@pytest.mark.parametrize("compact_every", [16, 2])
def test_customer_merge_equals_summary_and_is_idempotent(spark, odd, compact_every):
    store = tempfile.mkdtemp(prefix="merge-test-")
    parts = {n: _slices(read_raw(spark, odd, n)) for n in ("movie_review", "log_reviews", "user_purchase")}
    # Purchases arrive one batch late, so customers first appear from the review side.
    for i in range(BATCHES):
        merge.merge_customer_batch(spark, store, i, parts["movie_review"][i], parts["log_reviews"][i],
                                   parts["user_purchase"][i - 1] if i else None, compact_every=compact_every)
        if i == 1:
            snapshot = Counter(rows_of_spark(merge.current_customers(spark, store)))
            merge.merge_customer_batch(spark, store, i, parts["movie_review"][i], parts["log_reviews"][i],
                                       parts["user_purchase"][i - 1], compact_every=compact_every)
            assert Counter(rows_of_spark(merge.current_customers(spark, store))) == snapshot
    merge.merge_customer_batch(spark, store, BATCHES, purchases=parts["user_purchase"][-1],
                               compact_every=compact_every)
    got = Counter(rows_of_spark(merge.current_customers(spark, store)))
    assert got == Counter(rows_of_spark(star.customer_summary(spark, odd)))


def test_customers_whose_logs_arrive_in_several_batches(spark, tmp_path, monkeypatch):
    write_small_exports(spark, str(tmp_path))
    reviews, logs, purchases = (read_raw(spark, str(tmp_path), n) for n in ("movie_review", "log_reviews", "user_purchase"))
    plans = {}

    def write_batch(rows, folder, batch_id):
        plans[folder.rsplit("/", 1)[-1]] = plan_text(rows)
        batches.write_batch(rows, folder, batch_id)

    monkeypatch.setattr(merge, "write_batch", write_batch)
    store, early = str(tmp_path / "store"), F.col("log").contains("Texas")
    merge.merge_customer_batch(spark, store, 0, reviews, logs.where(early), purchases)
    assert len(re.findall(r"^\(\d+\) Scan", plans["spend_parts"], re.MULTILINE)) == 1  # purchases are read once
    assert Counter(rows_of_spark(merge.current_customers(spark, store))) == Counter([("7", 7, 2, 3)])
    for _ in range(2):  # a repeated batch changes nothing
        merge.merge_customer_batch(spark, store, 1, logs=logs.where(~early))
        assert Counter(rows_of_spark(merge.current_customers(spark, store))) == Counter([("7", 7, 2, 4), ("8", 9, 1, 2)])


def test_location_keys_never_change(spark, odd):
    dim_dir = tempfile.mkdtemp(prefix="dim-test-") + "/location"
    seen = {}
    for i, part in enumerate(_slices(read_raw(spark, odd, "log_reviews"))):
        merge.merge_location_batch(spark, dim_dir, i, part)
        now = {r.name: r.location_id for r in merge.current_locations(spark, dim_dir).collect()}
        assert all(now[name] == key for name, key in seen.items())
        assert len(set(now.values())) == len(now)
        seen = now
    merge.merge_location_batch(spark, dim_dir, 1, _slices(read_raw(spark, odd, "log_reviews"))[1])
    assert {r.name: r.location_id for r in merge.current_locations(spark, dim_dir).collect()} == seen
    want = {r.name for r in star.dim_location(spark, odd).collect()}
    assert set(seen) == want
