"""Surrogate keys for dimension members.

``hash`` keys are ``xxhash64`` of the member name: deterministic, independent of
partitioning and of the other members, so they survive refreshes and let a
fact compute its keys without joining the dimension.  A guard in the plan
raises if two names of one dimension ever share a key.

``dense`` keys number the members from 0 in name order, NULL first.  They are
compact, but a new member shifts the keys after it.  They are assigned without
a single-task sort: members are range-partitioned by name and written once
(checkpointed, so every later read sees the same partitions), each range
numbers its members locally, and a running sum over the per-range counts (one
row per range, broadcast) turns local numbers into global ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.session import work_dir

KEY_MODES = ("hash", "dense")


def hash_key(name: Column) -> Column:
    """The hash surrogate key of a member name (NULL has a key too)."""
    return F.xxhash64(name)


def with_keys(members: DataFrame, key: str, mode: str = "hash", name: str = "name") -> DataFrame:
    """``(key, name)`` for each distinct name in ``members``; see the module notes on ``mode``.

    Hash keys take one shuffle: rows are grouped by key, and a key whose lowest
    and highest names differ, or that NULL shares with a name, raises.
    """
    if mode == "hash":
        found = members.groupBy(hash_key(F.col(name)).alias(key)).agg(
            F.min(name).alias(name), F.max(name).alias("_highest"),
            F.count(name).alias("_named"), F.count(F.lit(1)).alias("_rows"))
        clash = (F.col(name) != F.col("_highest")) | F.col("_named").between(1, F.col("_rows") - 1)
        guard = F.when(clash, F.raise_error(F.concat(F.lit(f"hash key collision in {key}: "), F.col(name)))).otherwise(F.lit(True))
        return found.where(guard).select(key, name)
    if mode == "dense":
        return _dense_keys(members.select(name).distinct(), key, name)
    raise ValueError(f"keys must be one of {KEY_MODES}, got {mode!r}")


def _dense_keys(members: DataFrame, key: str, name: str) -> DataFrame:
    spark = members.sparkSession
    work_dir(spark)
    ranges = max(1, spark.sparkContext.defaultParallelism)
    order = F.col(name).asc_nulls_first()
    ranged = (members.select(F.col(name)).repartitionByRange(ranges, order)
              .withColumn("_range", F.spark_partition_id()).checkpoint())
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_range").orderBy(order))
    numbered = ranged.withColumn("_local", local)
    return (numbered.join(F.broadcast(offsets), "_range")
            .select((F.col("_offset") + F.col("_local") - 1).cast("long").alias(key), F.col(name)))
