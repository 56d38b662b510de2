"""Jobs that leave their table behind: each writes its result and returns what was written.

A target folder holds one sub-folder per run and a manifest.  A run is entered in
the manifest once its files are complete, and readers take the latest entry: a
failed run leaves the earlier table in place, and a repeated run replaces it.
The sources are resolved before anything is written.  Without a target a new
folder under the shared work folder is used.

Logs and purchase lines are parsed once: accepted and refused rows are written
in the same pass, side by side, and only refused rows keep their raw text.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starling.operators.aggregates import profile
from starling.plans import purchase_analytics, staging, star
from starling.plans.exports import fresh_folder
from starling.sources.tables import read_raw

log = logging.getLogger(__name__)


def publish(rows: DataFrame, target: str, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` as the new content of the table at ``target``; the rows as written."""
    spark = rows.sparkSession
    run = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    writer = rows.write.partitionBy(partition_by) if partition_by else rows.write
    writer.parquet(f"{target}/run={run}")
    entry = spark.createDataFrame([(run, rows.schema.json())], "run string, columns string")
    entry.coalesce(1).write.mode("append").parquet(f"{target}/_manifest")
    return current(spark, target)


def current(spark: SparkSession, target: str) -> DataFrame:
    """The table at ``target`` as its latest complete run wrote it."""
    latest = spark.read.parquet(f"{target}/_manifest").orderBy(F.desc("run")).first()
    columns = StructType.fromJson(json.loads(latest["columns"]))
    return spark.read.schema(columns).parquet(f"{target}/run={latest['run']}")


def split_refused(checked: DataFrame, accepted: list[str], raw: list[str]) -> DataFrame:
    """Accepted columns of rows without a ``reason``, raw columns of the others, and which they are."""
    refused = F.col("reason").isNotNull()
    return checked.select(*[F.when(~refused, F.col(c)).alias(c) for c in accepted],
                          *[F.when(refused, F.col(c)).alias(c) for c in raw], "reason", refused.alias("refused"))


def classify_reviews(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the staged review table."""
    return publish(staging.classify_reviews(spark, root), target or fresh_folder(spark, "staged-reviews"))


def _stage_logs(spark: SparkSession, root: str, target: str | None) -> DataFrame:
    checked = staging.shred_logs(read_raw(spark, root, "log_reviews"))
    rows = split_refused(checked, staging.STAGED_LOG_COLUMNS, ["id_review", "log"])
    return publish(rows, target or fresh_folder(spark, "staged-logs"), "refused")


def parse_logs(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the staged log table, with refused logs and the reasons beside it."""
    return _stage_logs(spark, root, target).where(~F.col("refused")).select(*staging.STAGED_LOG_COLUMNS)


def load_purchase_table(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace the purchase table, with refused lines and the reasons beside it, and log its profile."""
    checked = staging.conform_purchases(read_raw(spark, root, "user_purchase"))
    raw = [c for c in checked.columns if c.startswith(staging.RAW_PREFIX)]
    rows = publish(split_refused(checked, staging.PURCHASE_COLUMNS, raw), target or fresh_folder(spark, "purchases"), "refused")
    loaded = rows.where(~F.col("refused")).select(*staging.PURCHASE_COLUMNS)
    for row in profile(loaded, purchase_analytics.PURCHASE_DECLARED_TYPES).collect():
        log.info("loaded %s (%s): %d of %d filled", row.column_name, row.data_type, row.non_null, row.rows)
    return loaded


def clean_purchases(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the purchase table, then write the staged purchases from it."""
    return publish(staging.clean(load_purchase_table(spark, root)), target or fresh_folder(spark, "staged-purchases"))


def _dimension(spark: SparkSession, root: str, attribute: str, target: str | None) -> DataFrame:
    return publish(star.dimension_from_exports(spark, root, attribute), target or fresh_folder(spark, f"dim-{attribute}"))


def dim_device(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the device dimension."""
    return _dimension(spark, root, "device", target)


def dim_os(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the operating-system dimension."""
    return _dimension(spark, root, "os", target)


def dim_date(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the date dimension."""
    return _dimension(spark, root, "date", target)


def dim_location(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the location dimension."""
    return _dimension(spark, root, "location", target)


def dim_browser(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the browser dimension."""
    return _dimension(spark, root, "browser", target)


def review_fact(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the review fact, clustered by location so that filters on states skip row groups."""
    return publish(star.review_fact(spark, root).sortWithinPartitions("location_id"), target or fresh_folder(spark, "review-fact"))


def customer_summary(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the customer table."""
    return publish(star.customer_summary(spark, root), target or fresh_folder(spark, "customers"))
