"""Relational tables over JDBC: replace a table with declared types, append, read in parallel.

The purchase table is recreated with its declared column types, rows are
sent ``batch_size`` at a time (each task commits once, when all its rows are in),
and reads are split into ranges of a numeric column so that
several tasks read at once.  Connection settings are arguments; nothing here
names a host or a login.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling import schemas


def replace_table(df: DataFrame, url: str, table: str, properties: dict,
                  column_types: str = schemas.PURCHASE_DDL_TYPES, batch_size: int = 10000,
                  max_connections: int | None = None) -> None:
    """Drop and recreate ``table`` with ``column_types``, then insert ``df`` as plain appends."""
    writer = (df.write.mode("overwrite")
              .option("createTableColumnTypes", column_types)
              .option("batchsize", str(batch_size))
              .option("truncate", "false"))
    if max_connections:
        writer = writer.option("numPartitions", str(max_connections))
    writer.jdbc(url, table, properties=properties)


def append_rows(df: DataFrame, url: str, table: str, properties: dict, batch_size: int = 10000) -> None:
    """Insert ``df`` into an existing table, ``batch_size`` rows per round trip and one commit per task."""
    df.write.mode("append").option("batchsize", str(batch_size)).jdbc(url, table, properties=properties)


def read_table(spark: SparkSession, url: str, table: str, properties: dict,
               split_column: str | None = None, bounds: tuple[int, int] | None = None,
               partitions: int = 1) -> DataFrame:
    """Read ``table``; with ``split_column`` the read is split into ``partitions`` ranges between ``bounds``.

    Rows whose split column is NULL or outside the bounds are still read (the
    first and last ranges are open), so the bounds only steer the split.
    Timestamps come back without a time zone, as they were written.
    """
    reader = spark.read.option("preferTimestampNTZ", "true")
    if not split_column:
        return reader.jdbc(url, table, properties=properties)
    if not bounds or bounds[0] >= bounds[1]:
        raise ValueError("a split read needs the lowest and highest value of its column as bounds")
    return reader.jdbc(url, table, column=split_column, lowerBound=bounds[0], upperBound=bounds[1],
                       numPartitions=partitions, properties=properties)
