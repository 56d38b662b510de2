"""Grouped counts, top-k rankings, copy detection and column profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int | None) -> DataFrame:
    """The first ``k`` rows in ``order`` (all rows, ordered, when ``k`` is None).

    Spark plans an ordered limit as a per-partition top-k followed by one
    merge of ``k`` rows per partition, so no full sort of the input happens.
    """
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)


def ranked_top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """Top ``k`` rows in ``order`` with a 1-based ``rank`` column in that order."""
    best = top_k(df, order, k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def copies(df: DataFrame, columns: list[str] | None = None, min_copies: int = 2,
           name: str = "copies") -> DataFrame:
    """Groups of rows equal on ``columns`` (NULL equals NULL) with at least ``min_copies`` rows.

    Grouping treats NULLs as equal and compares text exactly.  Partial
    aggregation collapses copies map-side, so even one hot group moves one row
    per partition through the shuffle.
    """
    columns = columns or df.columns
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias(name))
            .where(F.col(name) >= F.lit(min_copies)))


def profile(df: DataFrame, declared: dict[str, str]) -> DataFrame:
    """Per column: declared type, non-NULL values and total rows, in one pass.

    One global aggregate computes every count (partial counts per task, one
    row merged), then the single row is unpivoted into one row per column.
    """
    cols = list(declared)
    aggs = [F.count(F.col(c)).alias(c) for c in cols] + [F.count(F.lit(1)).alias("_rows")]
    wide = df.agg(*aggs)
    long = wide.unpivot("_rows", cols, "column_name", "non_null")
    types = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(declared[c]))])
    return long.select(
        "column_name",
        F.element_at(types, F.col("column_name")).alias("data_type"),
        F.col("non_null").cast("long").alias("non_null"),
        F.col("_rows").cast("long").alias("rows"),
    )
