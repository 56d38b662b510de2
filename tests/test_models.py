"""Learned models: held-out quality of the sentiment classifier, coverage of the segments."""

from __future__ import annotations

from starling.plans import models, staging
from starling.sources.tables import read_raw


def test_sentiment_model_generalises(spark, sf001):
    reviews = read_raw(spark, sf001, "movie_review")
    scored, accuracy = models.train_and_score(reviews)
    positives = staging.classify(reviews).agg({"positive_review": "avg"}).first()[0]
    majority = max(positives, 1 - positives)
    assert accuracy > 0.9 and accuracy > majority + 0.2
    assert scored.count() == read_raw(spark, sf001, "movie_review").count()


def test_every_customer_gets_a_segment(spark, sf001):
    seg = models.customer_segments(spark, sf001)
    loaded = staging.load_purchase_table(spark, sf001)
    customers = loaded.where("customer_id IS NOT NULL").select("customer_id").distinct().count()
    assert seg.count() == customers
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= set(range(models.SEGMENTS))
