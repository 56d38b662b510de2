"""Reading the raw exports and written tables by name under a root folder.

A table ``name`` under ``root`` is the Parquet file or folder ``root/name.parquet``
(or ``root/name`` when that exists).  Columns are bound by name against the
declared schema, never by position, and never inferred.  Path resolution is
eager in Spark, so a missing input fails when the DataFrame is built, before
any job writes anything.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling import schemas


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Where table ``name`` lies under ``root``; FileNotFoundError when it is absent."""
    base = root.rstrip("/")
    for candidate in (f"{base}/{name}.parquet", f"{base}/{name}"):
        try:
            spark.read.parquet(candidate)
            return candidate
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
    raise FileNotFoundError(f"table {name!r} not found under {root!r}")


def read_parquet_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` under ``root`` as stored; FileNotFoundError when it is absent."""
    return spark.read.parquet(table_path(spark, root, name))


def read_raw(spark: SparkSession, root: str, name: str, partitions: int | None = None) -> DataFrame:
    """A raw export with all columns as text, selected by name in declared order.

    The scan's splits are kept unless ``partitions`` asks for a number of them,
    which shuffles the whole export: use it for an export that came as one
    file that cannot be split.
    """
    schema = schemas.RAW_SCHEMAS[name]
    df = read_parquet_table(spark, root, name)
    df = df.select([F.col(f.name).cast("string").alias(f.name) for f in schema.fields])
    return df.repartition(partitions) if partitions else df


def read_inputs(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    """Every named raw export, resolved together so a missing one fails up front."""
    return {n: read_raw(spark, root, n) for n in names}


def read_raw_csv(spark: SparkSession, path: str, name: str, multi_line: bool = False,
                 options: dict | None = None) -> DataFrame:
    """A raw CSV export with a header, bound by column name, all values as text.

    Columns are matched by header name, so an export with reordered columns
    reads the same; a missing column raises.  ``multi_line`` reads quoted values
    that span lines; it makes each file a single split, so keep it off for
    exports that do not need it.
    """
    schema = schemas.RAW_SCHEMAS[name]
    reader = (spark.read.option("header", True).option("inferSchema", False)
              .option("multiLine", multi_line).option("escape", '"'))
    df = reader.options(**(options or {})).csv(path)
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{path}: header lacks {missing}")
    return df.select([F.col(f.name).cast("string").alias(f.name) for f in schema.fields])
