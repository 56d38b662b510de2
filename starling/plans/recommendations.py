"""Products to recommend to each customer, learnt from what all customers bought.

Customers and products get factors by alternating least squares on how much was bought. What a
customer has bought already must not come up again, and may be much: to be sure of ten others, a
customer who bought n products is given the n + 10 best ones, from which the bought ones are removed.
Customers are scored in classes by n, so the work follows the number of purchases, not the customer who
bought most.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.operators import keys as keyops
from starling.plans import staging
from starling.plans.exports import fresh_folder
from starling.plans.published import publish

#: Customers of one class have bought up to so many times the products of the class below.
STEP = 4


def bought(purchases: DataFrame) -> DataFrame:
    """customer_id, stock_code and lines: how often each known customer bought each product."""
    sold = F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull() & (F.col("quantity") > 0)
    return purchases.where(sold).groupBy("customer_id", "stock_code").agg(F.count(F.lit(1)).alias("lines"))


def recommend(pairs: DataFrame, best: int = 10, rank: int = 16, iterations: int = 8, seed: int = 1) -> DataFrame:
    """customer_id, rank, stock_code and score of the best products that each customer hasn't bought.

    `pairs` is as `bought` gives it; it is read several times, so pass a stored table. Customers get
    fewer products, or none, only where they have bought nearly all. Equal scores rank by code.
    """
    products = keyops.with_keys(pairs.select("stock_code"), "item", mode="dense", name="stock_code").withColumn("item", F.col("item").cast("int"))
    numbered = pairs.join(products, "stock_code")
    weight = F.log1p(F.col("lines").cast("double")).alias("weight")
    als = ALS(rank=rank, maxIter=iterations, implicitPrefs=True, alpha=10.0, regParam=0.1, userCol="customer_id", itemCol="item", ratingCol="weight", seed=seed)
    sizes = pairs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("products"))
    classes = sizes.withColumn("class", F.ceil(F.log(float(STEP), F.col("products"))).cast("int"))
    present = sorted(r["class"] for r in classes.select("class").distinct().collect())  # a few classes, as they grow by a factor
    if not present:
        return pairs.sparkSession.createDataFrame([], "customer_id int, rank int, stock_code string, score double")
    model = als.fit(numbered.select("customer_id", "item", weight))
    lists = [model.recommendForUserSubset(classes.where(F.col("class") == c), best + STEP**c) for c in present]
    scored = reduce(DataFrame.unionAll, lists).select("customer_id", F.explode("recommendations").alias("r"))
    named = scored.select("customer_id", "r.item", F.col("r.rating").cast("double").alias("score")).join(products, "item")
    new = named.join(pairs, ["customer_id", "stock_code"], "left_anti")
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), "stock_code")
    ranked = new.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("customer_id", "rank", "stock_code", "score")


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """`recommend` for every customer in the purchase export under `root`."""
    pairs = publish(bought(staging.load_purchase_table(spark, root)), fresh_folder(spark, "bought-products"))
    return recommend(pairs)
