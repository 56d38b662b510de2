"""Landing the raw exports, text export of purchases and the CSV round trip."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling import schemas
from starling.session import work_dir
from starling.plans import staging
from starling.sources import files
from starling.sources.tables import read_inputs

LANDED_TABLES = ("movie_review", "log_reviews")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the session's shared work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def land(spark: SparkSession, root: str, raw_layer: str, tables=LANDED_TABLES,
         fmt: str = "parquet") -> DataFrame:
    """Copy raw exports unchanged into ``raw_layer/<table>``; one summary row per table.

    Every source is resolved before anything is written, so a missing input
    fails without touching the raw layer.  A rerun replaces the landed copy.
    The summary counts the rows as read back from the landed files.
    """
    sources = read_inputs(spark, root, tables)
    for name, df in sources.items():
        target = f"{raw_layer.rstrip('/')}/{name}"
        if fmt == "parquet":
            files.write_table(df, target, mode="overwrite")
        elif fmt == "csv":
            files.write_csv(df, target, mode="overwrite")
        else:
            raise ValueError(f"fmt must be 'parquet' or 'csv', got {fmt!r}")
    summaries = []
    for name in sources:
        target = f"{raw_layer.rstrip('/')}/{name}"
        landed = (spark.read.parquet(target) if fmt == "parquet"
                  else files.read_csv(spark, target, schemas.RAW_SCHEMAS[name]))
        summaries.append(landed.agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(name).alias("table_name"), "rows"))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def land_raw_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Land the review and log exports in a new raw-layer folder; rows written per table."""
    return land(spark, root, fresh_folder(spark, "raw"))


def export_lines(purchases: DataFrame, export_dir: str, mode: str = "errorifexists") -> None:
    """Write the purchase rows as JSON lines under ``export_dir``.

    An existing export is only replaced when ``mode`` is ``overwrite``.
    """
    files.write_json_lines(purchases, export_dir, mode)


def export_purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    """Export the loaded purchase table as JSON lines; returns the written lines."""
    target = fresh_folder(spark, "purchase-export")
    export_lines(staging.load_purchase_table(spark, root), target)
    return files.read_lines(spark, target)


def purchase_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write staged purchases as CSV with a header and read them back by name, losslessly."""
    target = fresh_folder(spark, "purchase-csv")
    files.write_csv(staging.clean_purchases(spark, root), target)
    return files.read_csv(spark, target, schemas.PURCHASE)


# ---------------------------------------------------------------- SQL statements of the same results
# DuckDB SQL (raw tables as views) for what landing and the CSV round trip return.

LAND_RAW_INPUTS_SQL = """
SELECT 'movie_review' AS table_name, count(*) AS rows FROM movie_review
UNION ALL SELECT 'log_reviews', count(*) FROM log_reviews"""

PURCHASE_CSV_ROUNDTRIP_SQL = staging.CLEAN_PURCHASES_SQL
