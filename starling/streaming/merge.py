"""Incremental upkeep of gold tables as new batches of the exports arrive.

Customer table
    Each batch is reduced to small per-key parts, written under the batch id:
    spend per customer, review counts per (review id, user) and complete-log
    counts per log id.  The customers the batch can change are those with new
    purchases, new reviews, or reviews whose id gained logs; only they are
    recomputed, from the parts of all batches up to this one, and merged into a
    keyed table in which a later batch wins.  The parts of a batch are
    rewritten, never appended, so applying a batch twice (a retry or a restart)
    changes nothing.  Every ``compact_every`` batches the parts so far are
    folded into one snapshot per key, so a batch reads the latest snapshot plus
    the few parts written since, not every part ever written.

Location dimension
    New members of a batch (names not seen in earlier batches) are added under
    the hash key of their name.  No numbering is needed, and existing members
    are never rewritten, so their keys never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starling import schemas
from starling.operators import keys as keyops
from starling.operators.keyed_table import KeyedTable
from starling.plans import staging, star
from starling.streaming.batches import BATCH, read_batches, write_batch

SPEND_PARTS = StructType([
    StructField("customer_id", StringType(), True),
    StructField("spend", LongType(), True),
    StructField("lines", LongType(), True),
])
REVIEW_PARTS = StructType([
    StructField("review_id", StringType(), True),
    StructField("user_id", StringType(), True),
    StructField("n", LongType(), True),
    StructField("pos", LongType(), True),
])
LOG_PARTS = StructType([
    StructField("log_id", StringType(), True),
    StructField("n", LongType(), True),
])
LOCATION_DIM = StructType([
    StructField("location_id", LongType(), True),
    StructField("name", StringType(), True),
])


def _empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schemas.RAW_SCHEMAS[name])


# Part table -> (schema, key columns, summed columns).
PARTS = {
    "spend_parts": (SPEND_PARTS, ["customer_id"], ["spend", "lines"]),
    "review_parts": (REVIEW_PARTS, ["review_id", "user_id"], ["n", "pos"]),
    "log_parts": (LOG_PARTS, ["log_id"], ["n"]),
}


def _parts_through(spark: SparkSession, store: str, part: str, batch_id: int) -> DataFrame:
    """Rows of ``part`` covering batches 0..batch_id: the latest snapshot below it plus later parts.

    Snapshot rows carry batch id -1, so they never pass for the current batch.
    """
    schema, _, _ = PARTS[part]
    snapshots = read_batches(spark, f"{store}/{part}_snapshot", schema, keep_batch=True, before=batch_id)
    last = snapshots.agg(F.max(BATCH).alias("m")).first()["m"]
    recent = read_batches(spark, f"{store}/{part}", schema, keep_batch=True, before=batch_id + 1)
    if last is None:
        return recent
    folded = snapshots.where(F.col(BATCH) == last).withColumn(BATCH, F.lit(-1).cast("long"))
    return folded.unionByName(recent.where(F.col(BATCH) > last))


def _snapshot(spark: SparkSession, store: str, batch_id: int) -> None:
    """Fold every part of batches 0..batch_id into one row per key."""
    for part, (_, keys, sums) in PARTS.items():
        rows = _parts_through(spark, store, part, batch_id)
        folded = rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
        write_batch(folded, f"{store}/{part}_snapshot", batch_id)


def merge_customer_batch(spark: SparkSession, store: str, batch_id: int,
                         reviews: DataFrame | None = None, logs: DataFrame | None = None,
                         purchases: DataFrame | None = None, compact_every: int = 16) -> None:
    """Apply one batch of raw review, log and purchase rows to the customer table in ``store``."""
    reviews = reviews if reviews is not None else _empty(spark, "movie_review")
    logs = logs if logs is not None else _empty(spark, "log_reviews")
    purchases = purchases if purchases is not None else _empty(spark, "user_purchase")

    loaded = staging.loaded_purchases(staging.conform_purchases(purchases))
    spend = star.spend_per_customer(loaded, "truncate", F.count(F.lit(1)).alias("lines"))
    spend_part = spend.select(F.col("customer_id").cast("string").alias("customer_id"),
                              F.col("amount_spent").alias("spend"), "lines")
    review_part = (star.review_side(staging.classify(reviews)).where(F.col("review_id").isNotNull())
                   .groupBy("review_id", "user_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("positive_review").cast("long").alias("pos")))
    log_part = (star.complete_logs(star.log_side(staging.accepted_logs(staging.shred_logs(logs))))
                .groupBy("log_id").agg(F.count(F.lit(1)).alias("n")))
    write_batch(spend_part, f"{store}/spend_parts", batch_id)
    write_batch(review_part, f"{store}/review_parts", batch_id)
    write_batch(log_part, f"{store}/log_parts", batch_id)

    spend_all = _parts_through(spark, store, "spend_parts", batch_id)
    reviews_all = _parts_through(spark, store, "review_parts", batch_id)
    logs_all = _parts_through(spark, store, "log_parts", batch_id)
    new_logs = logs_all.where(F.col(BATCH) == batch_id).select("log_id")
    affected = (spend_all.where(F.col(BATCH) == batch_id).select(F.col("customer_id").alias("k"))
                .unionByName(reviews_all.where(F.col(BATCH) == batch_id).select(F.col("user_id").alias("k")))
                .unionByName(reviews_all.join(new_logs, reviews_all["review_id"] == new_logs["log_id"], "left_semi")
                             .select(F.col("user_id").alias("k")))
                .where(F.col("k").isNotNull()).distinct())

    spend_now = (spend_all.join(affected, spend_all["customer_id"] == affected["k"], "left_semi")
                 .groupBy("customer_id").agg(F.sum("spend").alias("amount_spent")))
    # Reviewers without a purchase are left out first; a log id has at most one row per part, so logs need no grouping.
    own_reviews = reviews_all.join(spend_now, reviews_all["user_id"] == spend_now["customer_id"], "inner")
    logs_of_id = logs_all.select("log_id", F.col("n").alias("logs"))
    changes = (own_reviews.join(logs_of_id, own_reviews["review_id"] == logs_of_id["log_id"], "inner")
               .groupBy("customer_id", "amount_spent")
               .agg(F.sum(F.col("pos") * F.col("logs")).alias("num_pos_reviews"),
                    F.sum(F.col("n") * F.col("logs")).alias("num_reviews")))
    _customers(store).merge(changes.withColumn(BATCH, F.lit(batch_id).cast("long")), one_per_key=True)
    if compact_every and (batch_id + 1) % compact_every == 0:
        _snapshot(spark, store, batch_id)


def _customers(store: str) -> KeyedTable:
    columns = StructType([*schemas.CUSTOMER.fields, StructField(BATCH, LongType(), True)])
    return KeyedTable(f"{store}/customers", columns, ("customer_id",), BATCH)


def current_customers(spark: SparkSession, store: str) -> DataFrame:
    """The customer table as of the latest batch."""
    return _customers(store).read(spark).drop(BATCH)


def merge_location_batch(spark: SparkSession, dim_dir: str, batch_id: int, logs: DataFrame) -> None:
    """Add the new location members of one batch of raw logs, each under the hash key of its name, which never changes."""
    members = star.log_side(staging.accepted_logs(staging.shred_logs(logs))).select(
        F.col("location").alias("name")).distinct()
    existing = read_batches(spark, dim_dir, LOCATION_DIM, before=batch_id)
    fresh = members.join(existing, members["name"].eqNullSafe(existing["name"]), "left_anti")
    keyed = keyops.with_keys(fresh, "location_id")
    write_batch(keyed, dim_dir, batch_id)


def current_locations(spark: SparkSession, dim_dir: str) -> DataFrame:
    """The grown location dimension."""
    return read_batches(spark, dim_dir, LOCATION_DIM)

