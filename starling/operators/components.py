"""Connected components of a graph that is too large for one machine.

Every node is drawn towards the smallest node it can see, alternately through its larger and its smaller
neighbours, until each component is a star around its smallest node. The number of rounds grows with the
logarithm of the longest chain, not with its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.session import work_dir


def _towards_smallest(pairs: DataFrame) -> DataFrame:
    """Adds to each pair (node, other) the smallest of all that `node` is paired with and itself."""
    least = pairs.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("least", "node"))
    return pairs.join(least, "node")


def components(links: DataFrame) -> DataFrame:
    """node and component for each node that is linked to another, from links (a, b) between comparable ids.

    The component is its smallest node. Repeated links, both directions and links to oneself do no harm.
    """
    work_dir(links.sparkSession)  # rounds are cut off from each other by checkpoints
    distinct = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct().checkpoint()
    seen = None
    while True:
        state = distinct.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen:
            return distinct.select("node", F.col("other").alias("component")).union(distinct.select("other", "other").distinct())
        seen = state
        both = distinct.union(distinct.select("other", "node"))
        large = _towards_smallest(both).where(F.col("other") > F.col("node")).select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        small = _towards_smallest(large)
        drawn = small.select("other", "least").union(small.select("node", "least")).toDF("node", "other")
        distinct = drawn.where(F.col("node") != F.col("other")).distinct().checkpoint()
