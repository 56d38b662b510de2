"""The daily refresh: raw exports to staged tables to a consistent set of gold tables.

Order and guarantees:

1. every input is resolved first, so a missing export fails before anything
   is written;
2. staged tables and quarantines are written once (the XML is parsed once,
   and accepted and refused rows come from the same pass);
3. gold tables are built from the written staged tables, so each of the seven
   gold plans starts from a compact columnar scan instead of re-running the
   staging work, and lineage is cut at that boundary;
4. each refresh writes into its own new folder; only when all seven gold
   tables are complete is a manifest row committed for it.  Readers resolve
   the latest committed manifest, so they see all seven new tables or the
   previous seven, never a mix, and an interrupted refresh leaves only an
   unreferenced folder behind.

Keys are hash keys, so two refreshes of the same inputs write identical tables
and the fact's keys agree with the dimensions by construction.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling import schemas
from starling.plans import staging, star
from starling.plans.published import split_refused
from starling.session import work_dir
from starling.sources import files
from starling.sources.tables import read_inputs

GOLD_TABLES = ("devices", "os", "date", "location", "browser", "review", "customer")


def _refresh_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _write_all(tables: dict[str, DataFrame], base: str, workers: int) -> None:
    """Write independent tables as concurrent Spark jobs (they share the cluster's slots).

    Tables that hold refused rows beside accepted ones are partitioned by which they are.
    """
    def write(df: DataFrame, path: str) -> None:
        (df.write.partitionBy("refused") if "refused" in df.columns else df.write).parquet(path)

    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tables)))) as pool:
        futures = [pool.submit(write, df, f"{base}/{name}") for name, df in tables.items()]
        for f in futures:
            f.result()


def refresh(spark: SparkSession, root: str, warehouse: str, workers: int = 4) -> str:
    """Run one refresh of ``warehouse`` from the raw exports under ``root``; returns its id."""
    raw = read_inputs(spark, root, ("movie_review", "log_reviews", "user_purchase"))
    rid = _refresh_id()
    base = f"{warehouse.rstrip('/')}/refresh={rid}"

    # Each raw row is parsed or converted once: accepted and refused rows go to
    # the same table in one pass, apart by partition.
    checked = {
        "log_reviews": (staging.shred_logs(raw["log_reviews"]), staging.STAGED_LOG_COLUMNS, ["id_review", "log"]),
        "purchase_table": (staging.conform_purchases(raw["user_purchase"]), staging.PURCHASE_COLUMNS,
                           [staging.RAW_PREFIX + c for c in schemas.PURCHASE_COLUMN_NAMES]),
    }
    split = {name: split_refused(*parts) for name, parts in checked.items()}
    _write_all({"movie_review": staging.classify(raw["movie_review"]), **split}, f"{base}/staging", workers)
    stage = {"movie_review": spark.read.parquet(f"{base}/staging/movie_review")}
    for name, (_, accepted, _) in checked.items():
        rows = spark.read.schema(split[name].schema).parquet(f"{base}/staging/{name}")
        stage[name] = rows.where(~F.col("refused")).select(*accepted)
    files.write_table(staging.clean(stage["purchase_table"]), f"{base}/staging/purchase_data")

    reviews = star.review_side(stage["movie_review"])
    logs = star.log_side(stage["log_reviews"])
    gold_dir = f"{base}/gold"
    gold = {table: star.dimension(logs, attr) for attr, (_, table, _) in schemas.DIMENSIONS.items()}
    # Clustering fact files by location key lets report filters on states skip row groups.
    gold["review"] = star.build_fact(reviews, logs).sortWithinPartitions("location_id")
    _write_all(gold, gold_dir, workers)
    fact = spark.read.parquet(f"{gold_dir}/review")
    files.write_table(customers_from_fact(stage["purchase_table"], fact), f"{gold_dir}/customer")

    manifest = spark.createDataFrame([(rid, gold_dir)], "refresh_id string, gold_dir string")
    manifest.coalesce(1).write.mode("append").parquet(f"{warehouse.rstrip('/')}/_manifest")
    return rid


def customers_from_fact(purchases: DataFrame, fact: DataFrame, price: str = "truncate") -> DataFrame:
    """Customer table from loaded purchases and a written review fact."""
    spend = star.spend_per_customer(purchases, price).select(
        F.col("customer_id").cast("string").alias("customer_id"), "amount_spent")
    counts = (fact.where(F.col("user_id").isNotNull()).groupBy("user_id")
              .agg(F.sum("positive_review").cast("long").alias("num_pos_reviews"),
                   F.count("positive_review").alias("num_reviews")))
    return (spend.join(counts, spend["customer_id"] == counts["user_id"], "inner")
            .select("customer_id", "amount_spent", "num_pos_reviews", "num_reviews"))


def current_gold(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """The seven gold tables of the latest committed refresh."""
    manifest = spark.read.parquet(f"{warehouse.rstrip('/')}/_manifest")
    latest = manifest.orderBy(F.col("refresh_id").desc()).first()
    if latest is None:
        raise FileNotFoundError(f"no committed refresh in {warehouse!r}")
    return {t: spark.read.parquet(f"{latest['gold_dir']}/{t}") for t in GOLD_TABLES}


def summary(gold: dict[str, DataFrame]) -> DataFrame:
    """One row per gold table: its name and row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
             for t, df in gold.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a warehouse under the shared work folder; row counts of the seven gold tables."""
    warehouse = f"{work_dir(spark)}/warehouse-{uuid.uuid4().hex[:12]}"
    refresh(spark, root, warehouse)
    return summary(current_gold(spark, warehouse))


def check_keys(gold: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose key does not resolve to its dimension, per key column (all zero when sound)."""
    fact = gold["review"]
    parts = []
    for attr, (_, table, key) in schemas.DIMENSIONS.items():
        missing = fact.join(gold[table].select(key), key, "left_anti")
        parts.append(missing.agg(F.count(F.lit(1)).alias("unresolved")).select(F.lit(key).alias("key"), "unresolved"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out




# ---------------------------------------------------------------- SQL statements of the same results
# DuckDB SQL (raw tables as views) for the refresh summary: gold table row counts.

WAREHOUSE_REFRESH_SQL = f"""WITH {star.CUSTOMER_CTE}
SELECT 'devices' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT device FROM log_side)) AS rows
UNION ALL SELECT 'os', (SELECT count(*) FROM (SELECT DISTINCT os FROM log_side))
UNION ALL SELECT 'date', (SELECT count(*) FROM (SELECT DISTINCT date FROM log_side))
UNION ALL SELECT 'location', (SELECT count(*) FROM (SELECT DISTINCT location FROM log_side))
UNION ALL SELECT 'browser', (SELECT count(*) FROM (SELECT DISTINCT browser FROM log_side))
UNION ALL SELECT 'review', (SELECT count(*) FROM fact_rows)
UNION ALL SELECT 'customer', (SELECT count(*) FROM spend s JOIN review_counts r ON s.customer_id = r.user_id)"""
