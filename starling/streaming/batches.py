"""Idempotent per-batch table writes and reads.

A table written by batches is a folder with one ``batch_id=<n>`` sub-folder per
batch.  Writing a batch replaces exactly its own sub-folder, so a batch that is
run again after a failure (Structured Streaming replays the last uncommitted
batch with the same id and the same rows) replaces its earlier output instead
of adding to it.  Spark commits each write as a whole, so a reader never sees a
half-written batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch_id"


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write (or rewrite) batch ``batch_id`` of the table at ``table_dir``."""
    df.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, table_dir: str, schema: StructType,
                 keep_batch: bool = False, before: int | None = None) -> DataFrame:
    """All batches of a table (empty when none has been written yet).

    ``before`` keeps only batches with a smaller id, which lets a batch be
    recomputed from exactly the state that preceded it.
    """
    full = StructType(list(schema.fields) + [StructField(BATCH, LongType(), True)])
    try:
        df = spark.read.schema(full).parquet(table_dir)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        df = spark.createDataFrame([], full)
    if before is not None:
        df = df.where(F.col(BATCH) < F.lit(before))
    return df if keep_batch else df.drop(BATCH)
