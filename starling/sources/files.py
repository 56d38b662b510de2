"""File sinks and sources: lossless CSV, JSON lines and Parquet tables.

Spark's CSV defaults lose data on a round trip: empty text turns into NULL,
surrounding spaces are trimmed on write, and a value with a line break splits
into two rows on read.  ``LOSSLESS_CSV`` fixes all of these: NULL is written as
the token ``\\N`` while empty text is written as ``""``, nothing is trimmed,
quotes are doubled, and the reader accepts quoted line breaks.  Text that begins
with a backslash gets another one in front, so that no text reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Writer and reader options of a CSV layout that keeps every value.
LOSSLESS_CSV = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
LOSSLESS_CSV_WRITE = {**LOSSLESS_CSV, "emptyValue": '""'}
LOSSLESS_CSV_READ = {**LOSSLESS_CSV, "emptyValue": "", "multiLine": "true", "enforceSchema": "false",
                     "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV files with a header, keeping every value."""
    marked = [F.when(F.col(f"`{f.name}`").startswith("\\"), F.concat(F.lit("\\"), f"`{f.name}`"))
              .otherwise(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, StringType)
              else F.col(f"`{f.name}`") for f in df.schema.fields]
    df.select(marked).write.mode(mode).options(**LOSSLESS_CSV_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` back by header name with the declared types.

    Quoted line breaks make each file a single split; this reader is for
    round trips and exports, not for large multi-line raw files.
    """
    df = spark.read.options(**LOSSLESS_CSV_READ).schema(schema).csv(path)
    return df.select([F.regexp_replace(f"`{f.name}`", r"^\\", "").alias(f.name) if isinstance(f.dataType, StringType)
                      else F.col(f"`{f.name}`") for f in schema.fields])


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON object per row and line; NULL fields are written as ``null``.

    Line breaks and quotes inside values are escaped, so no row spans two lines.
    """
    (df.write.mode(mode)
     .option("ignoreNullFields", "false")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
     .json(path))


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON lines back with the declared types (decimals read exactly)."""
    df = (spark.read.schema(schema)
          .option("mode", "FAILFAST")
          .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
          .json(path))
    return df.select([f.name for f in schema.fields])


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Text files as one row per line."""
    return spark.read.text(path).withColumnRenamed("value", column)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a Parquet table."""
    df.write.mode(mode).parquet(path)
