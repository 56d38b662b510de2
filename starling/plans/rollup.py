"""Revenue with all its subtotals in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.plans import staging

LEVELS = ["country", "month", "stock_code"]


def roll_up(purchases: DataFrame) -> DataFrame:
    """Lines, customers and revenue in total (level 0), by country (1), and month (2), and product (3).

    `level` tells a subtotal, whose finer columns are NULL, from a group whose value is missing. Lines
    are first summed per group and customer, so the levels are built from far fewer rows.
    """
    line = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
    each = purchases.groupBy("country", F.date_format("invoice_date", "yyyy-MM").alias("month"), "stock_code", "customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(line).alias("revenue")
    )
    finer = F.bit_count(F.grouping_id())  # columns that the row does not group by
    return each.rollup(*LEVELS).agg(
        (F.lit(len(LEVELS)) - finer).cast("int").alias("level"),
        F.sum("lines").alias("lines"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("revenue").cast("decimal(38,3)").alias("revenue"),
    ).select("level", *LEVELS, "lines", "customers", "revenue")


def revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    """`roll_up` of the purchase export under `root`."""
    return roll_up(staging.load_purchase_table(spark, root))


#: The same result as one SQL statement over the loaded purchase lines.
REVENUE_ROLLUP_SQL = f"""WITH {staging.CONFORMED_PURCHASES_CTE},
dated AS (SELECT *, strftime(invoice_date, '%Y-%m') AS month FROM loaded_purchases)
SELECT (3 - grouping(country) - grouping(month) - grouping(stock_code))::INTEGER AS level, country, month, stock_code,
       count(*) AS lines, count(DISTINCT customer_id) AS customers,
       sum(quantity::DECIMAL(18,0) * unit_price)::DECIMAL(38,3) AS revenue
FROM dated GROUP BY GROUPING SETS ((), (country), (country, month), (country, month, stock_code))"""
