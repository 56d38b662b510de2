"""Reviewers who are tied together by the connections that they review from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.text import trim_to_null
from starling.operators.components import components
from starling.plans import staging, star


def reviewer_groups(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """user_id, group_id and reviewers of everyone who shares address and phone number with another, directly or through others.

    `reviews` and `logs` are staged. A connection's reviewers are tied to the first of them instead of to
    each other, so a connection that very many use adds no more links than it has reviewers.
    """
    by = star.review_side(reviews).where(F.col("review_id").isNotNull() & F.col("user_id").isNotNull()).select("review_id", "user_id").distinct()
    came = logs.select(*[trim_to_null(F.col(c)).alias(c) for c in ("log_id", "ip", "phone_number")]).dropna().distinct()
    used = by.join(came, by["review_id"] == came["log_id"]).select("user_id", "ip", "phone_number").distinct()
    first = used.groupBy("ip", "phone_number").agg(F.min("user_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = components(used.join(first, ["ip", "phone_number"]).select(F.col("user_id").alias("a"), "b"))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("reviewers"))
    return groups.join(sizes, "component").select(F.col("node").alias("user_id"), F.col("component").alias("group_id"), "reviewers")


def linked_reviewers(spark: SparkSession, root: str) -> DataFrame:
    """`reviewer_groups` of the review and log exports under `root`."""
    return reviewer_groups(staging.classify_reviews(spark, root), staging.parse_logs(spark, root))


#: The same result as one SQL statement over both exports.
LINKED_REVIEWERS_SQL = f"""WITH RECURSIVE {staging.STAGED_REVIEWS_CTE},
{staging.SHREDDED_LOGS_CTE},
used AS (
  SELECT DISTINCT {star._trim_sql("r.user_id")} AS user_id, {star._trim_sql("l.ip")} AS ip, {star._trim_sql("l.phone_number")} AS phone
  FROM staged_reviews r JOIN shredded_logs l ON {star._trim_sql("r.review_id")} = {star._trim_sql("l.log_id")}
  WHERE l.reason IS NULL
),
links AS (
  SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM used a JOIN used b ON a.ip = b.ip AND a.phone = b.phone AND a.user_id <> b.user_id
),
reached AS (
  SELECT a AS user_id, a AS other FROM links UNION SELECT r.user_id, l.b FROM reached r JOIN links l ON l.a = r.other
)
SELECT user_id, min(other) AS group_id, count(*) AS reviewers FROM reached GROUP BY user_id"""
