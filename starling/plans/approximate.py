"""Sketch-based estimates: distinct counts, quantiles and frequent items.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1% target
error, whose per-task sketches are fixed-size and merge in one small shuffle no
matter how many rows or how skewed the groups.  Quantiles use Spark's
Greenwald-Khanna summary (``percentile_approx``).  Frequent stock codes are
counted exactly: partial aggregation already reduces each task to one row per
code, which is cheaper than any sketch at this cardinality and exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.aggregates import top_k
from starling.plans import purchase_analytics, staging, star

DISTINCT_RSD = 0.01
QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]
QUANTILE_ACCURACY = 10000


def approx_reviewers_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct reviewers per state among fact rows."""
    reviews, logs = star.review_inputs(spark, root)
    pairs = star.pair_counts(reviews, logs, review_by=["user_id"], log_by=["location"], positive=False)
    return (pairs.groupBy(F.col("location").alias("name"))
            .agg(F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("reviewers")))


def approx_customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per country of the loaded purchases."""
    p = staging.load_purchase_table(spark, root)
    return (p.groupBy("country")
            .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("customers")))


def approx_invoice_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and upper percentiles of invoice value."""
    totals = purchase_analytics.invoice_totals(staging.load_purchase_table(spark, root))
    q = totals.where(F.col("total").isNotNull()).agg(
        F.percentile_approx("total", QUANTILES, QUANTILE_ACCURACY).alias("values"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in QUANTILES]).alias("p"), F.col("values").alias("value"))
    return (q.select(F.explode(pairs).alias("q"))
            .select(F.col("q.p").cast("double").alias("p"), F.col("q.value").cast("decimal(38,3)").alias("value")))


def approx_top_stock_codes(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent stock codes among loaded purchase lines."""
    counts = (staging.load_purchase_table(spark, root).groupBy("stock_code")
              .agg(F.count(F.lit(1)).alias("lines")))
    return top_k(counts, [F.col("lines").desc(), F.col("stock_code").asc()], k)
