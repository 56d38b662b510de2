"""Loading the purchase export into the relational purchase table.

The source is resolved before the table is touched, rows are conformed to the
declared types in one pass, refused rows are written to a quarantine folder
with their reason, accepted rows replace the table (recreated with the declared
column types, sent ``batch_size`` rows at a time and committed once per task),
and a per-column load profile is logged and returned.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from starling import schemas
from starling.operators.aggregates import profile
from starling.plans import purchase_analytics, staging
from starling.sources import files, jdbc
from starling.sources.tables import read_raw

log = logging.getLogger(__name__)


def load_purchases(spark: SparkSession, root: str, url: str, table: str, properties: dict,
                   quarantine_dir: str, batch_size: int = 10000,
                   max_connections: int | None = None) -> DataFrame:
    """Replace the purchase table at ``url`` from the export under ``root``; returns the load profile."""
    raw = read_raw(spark, root, "user_purchase")
    conformed = staging.conform_purchases(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        files.write_table(staging.refused_purchases(conformed), quarantine_dir, mode="overwrite")
        loaded = staging.loaded_purchases(conformed)
        jdbc.replace_table(loaded, url, table, properties, schemas.PURCHASE_DDL_TYPES,
                           batch_size, max_connections)
        summary = profile(loaded, purchase_analytics.PURCHASE_DECLARED_TYPES).collect()
    finally:
        conformed.unpersist()
    for row in summary:
        log.info("loaded %s.%s (%s): %d of %d filled", table, row.column_name, row.data_type,
                 row.non_null, row.rows)
    return spark.createDataFrame(summary)
