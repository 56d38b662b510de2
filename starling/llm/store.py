"""Tables that operators read, and tables they write between two steps."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starling.session import work_dir
from starling.sources.tables import read_parquet_table


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table under a root folder."""
    return read_parquet_table(spark, root, "documents")


def new_folder(spark: SparkSession, label: str) -> str:
    """The path of a folder that does not exist yet, below the shared work folder."""
    return f"{work_dir(spark)}/{label}-{uuid4().hex}"


def written(df: DataFrame, label: str) -> DataFrame:
    """The rows, written once to the shared work folder and read back.

    Later steps then start from the files: nothing before them runs twice, and a lost executor
    takes no finished work with it.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
