"""Returned goods set off against the sales they came from, last in, first out.

A customer's sales and cancellations of one product are put in order of time. Every cancelled unit
takes back a unit of the latest sale that still has some, so a sale keeps the units that no later
cancellation reaches.

The order alone decides how much of a sale goes. Count the units that are still held after each row:
a sale of q units that raises the count from h - q to h has lost exactly those that the lowest later
count lies below h, at most q. The count never falls below nothing, which a running minimum accounts
for. So the whole job is a few window functions over one sort, with no row handled by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.plans import staging

PRODUCT = ["customer_id", "stock_code"]


def net_of_returns(purchases: DataFrame) -> DataFrame:
    """Units sold and units returned later, per customer, product, invoice and time of sale.

    `purchases` are loaded purchase lines. Lines without a customer, product, invoice or time are left
    out, as are positive lines on cancellations and negative lines on other invoices. At the same time
    sales come before cancellations, and of sales the one with the greater invoice number is taken
    back first. Cancelled units without an earlier sale change nothing.
    """
    cancelled = F.col("invoice_number").startswith("C")
    known = F.lit(True)
    for column in (*PRODUCT, "invoice_number", "invoice_date"):
        known = known & F.col(column).isNotNull()
    moves = purchases.filter(known & ((~cancelled & (F.col("quantity") > 0)) | (cancelled & (F.col("quantity") < 0))))
    # One row per sale, and one per time of cancellations, whose order among themselves doesn't matter.
    sale = F.when(~cancelled, F.col("invoice_number"))
    steps = moves.groupBy(*PRODUCT, "invoice_date", sale.alias("sale")).agg(F.sum("quantity").alias("units"))

    so_far = Window.partitionBy(*PRODUCT).orderBy("invoice_date", F.col("sale").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    # What comes later, read backwards: a running minimum takes one pass, one over all following rows doesn't.
    later = Window.partitionBy(*PRODUCT).orderBy(F.desc("invoice_date"), F.col("sale").desc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    # Cancellations beyond what is held count for nothing: they lower the balance, and the lowest
    # balance so far, by the same number.
    counted = steps.withColumn("balance", F.sum("units").over(so_far))
    held = F.col("balance") - F.least(F.min("balance").over(so_far), F.lit(0))
    counted = counted.withColumn("held", held)
    lost = F.col("held") - F.coalesce(F.min("held").over(later), F.col("held"))
    counted = counted.withColumn("lost", F.greatest(F.least(lost, F.col("units")), F.lit(0)))
    return counted.filter(F.col("sale").isNotNull()).select(
        *PRODUCT, F.col("sale").alias("invoice_number"), "invoice_date", F.col("units").alias("sold_units"), F.col("lost").alias("returned_units")
    )


def sales_net_of_returns(spark: SparkSession, root: str) -> DataFrame:
    """`net_of_returns` of the purchase export under `root`."""
    return net_of_returns(staging.load_purchase_table(spark, root))
