"""Purchase analytics over the loaded purchase table.

All of these are aggregations keyed by country, month, invoice, customer, hour
or stock code.  Sums and counts combine map-side, so one wholesale customer or
one country holding a large share of the lines does not concentrate the
shuffle.  Distinct customers and invoices are counted by grouping by them first,
so a hot group's rows spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling import schemas
from starling.operators.aggregates import profile, ranked_top_k
from starling.plans import staging

MONEY = "decimal(38,3)"


def line_value():
    """Exact quantity times unit price; NULL when either is NULL."""
    return F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")


def exact_sum():
    return F.sum(line_value()).cast(MONEY)


def _loaded(spark: SparkSession, root: str) -> DataFrame:
    return staging.load_purchase_table(spark, root)


def _per_invoice(purchases: DataFrame, *keys: str) -> DataFrame:
    """One row per key and invoice: lines, exact value, and whether the invoice cancels.

    Counting these rows counts distinct invoices without expanding every line,
    and a key with a large share of the lines is spread over its invoices.
    """
    return (purchases.groupBy(*keys, "invoice_number")
            .agg(F.count(F.lit(1)).alias("lines"), exact_sum().alias("value"))
            .withColumn("cancels", F.col("invoice_number").startswith("C")))


def spend_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Lines, exact revenue and distinct customers per country as stored."""
    per_customer = (_loaded(spark, root).groupBy("country", "customer_id")
                    .agg(F.count(F.lit(1)).alias("lines"), exact_sum().alias("revenue")))
    return per_customer.groupBy("country").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").cast(MONEY).alias("revenue"),
        F.count("customer_id").alias("customers"))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Exact revenue, invoices and cancellation invoices per calendar month."""
    p = (_loaded(spark, root).where(F.col("invoice_date").isNotNull())
         .withColumn("month", F.date_format("invoice_date", "yyyy-MM")))
    return _per_invoice(p, "month").groupBy("month").agg(
        F.sum("value").cast(MONEY).alias("revenue"), F.count("invoice_number").alias("invoices"),
        F.count_if("cancels").alias("cancelled_invoices"))


def customer_spend(purchases: DataFrame) -> DataFrame:
    """``(customer_id, spend)``: exact spend of customers with at least one priced line."""
    return (purchases.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(exact_sum().alias("spend"))
            .where(F.col("spend").isNotNull()))


def top_customers_by_spend(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest exact spend, ranked from 1."""
    spend = customer_spend(_loaded(spark, root))
    best = ranked_top_k(spend, [F.col("spend").desc(), F.col("customer_id").asc()], k)
    return best.select("rank", "customer_id", "spend")


def top_products_by_revenue(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` stock codes with the highest exact revenue, with units sold."""
    per_code = (_loaded(spark, root).groupBy("stock_code")
                .agg(exact_sum().alias("revenue"), F.sum("quantity").cast("long").alias("units"))
                .where(F.col("revenue").isNotNull()))
    best = ranked_top_k(per_code, [F.col("revenue").desc(), F.col("stock_code").asc()], k)
    return best.select("rank", "stock_code", "revenue", "units")


def cancellation_rate_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per country: invoices, cancellation invoices and their share."""
    c = _per_invoice(_loaded(spark, root), "country").groupBy("country").agg(
        F.count("invoice_number").alias("invoices"), F.count_if("cancels").alias("cancelled"))
    rate = F.when(F.col("invoices") > 0, F.col("cancelled").cast("double") / F.col("invoices"))
    return c.select("country", "invoices", "cancelled", rate.alias("rate"))


def invoice_totals(purchases: DataFrame) -> DataFrame:
    """One row per invoice number: lines, units and exact value."""
    return (purchases.where(F.col("invoice_number").isNotNull())
            .groupBy("invoice_number")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("units"),
                 exact_sum().alias("total")))


def invoice_totals_query(spark: SparkSession, root: str) -> DataFrame:
    """Lines, units and exact value of every invoice in the loaded purchase table."""
    return invoice_totals(_loaded(spark, root))


def invoice_size_profile(spark: SparkSession, root: str) -> DataFrame:
    """How many invoices have each number of lines, with their share of all invoices.

    Built on ``invoice_totals`` (one row per invoice), so the second grouping
    runs over invoices, not lines; the share divides by the global invoice
    count, taken from the same aggregate.
    """
    per_size = (invoice_totals(_loaded(spark, root)).groupBy("lines")
                .agg(F.count(F.lit(1)).alias("invoices")))
    return per_size.select(
        "lines", "invoices",
        (F.col("invoices") / F.sum("invoices").over(Window.partitionBy())).alias("share"))


def customer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: first and last purchase, invoices, lines and exact spend."""
    p = _loaded(spark, root).where(F.col("customer_id").isNotNull())
    per_invoice = p.groupBy("customer_id", "invoice_number").agg(
        F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last"),
        F.count(F.lit(1)).alias("lines"), exact_sum().alias("value"))
    return per_invoice.groupBy("customer_id").agg(
        F.min("first").alias("first_purchase"), F.max("last").alias("last_purchase"),
        F.count("invoice_number").alias("invoices"), F.sum("lines").alias("lines"), F.sum("value").cast(MONEY).alias("spend"))


def lapsed_customers(spark: SparkSession, root: str, days: int = 90) -> DataFrame:
    """Customers whose last purchase lies more than ``days`` days before the latest invoice date.

    One aggregate per customer holds the last purchase; the latest invoice date
    overall, anonymous sales included, is the maximum of the same aggregate.
    """
    last = (_loaded(spark, root).where(F.col("invoice_date").isNotNull())
            .groupBy("customer_id").agg(F.max("invoice_date").alias("last_purchase")))
    latest = last.agg(F.max("last_purchase").cast("date").alias("latest"))  # one row
    inactive = F.datediff(F.col("latest"), F.col("last_purchase").cast("date"))
    return (last.where(F.col("customer_id").isNotNull()).join(F.broadcast(latest))
            .select("customer_id", "last_purchase", inactive.cast("int").alias("days_inactive"))
            .where(F.col("days_inactive") > F.lit(days)))


def hourly_purchase_profile(spark: SparkSession, root: str) -> DataFrame:
    """Lines and invoices by hour of the day."""
    p = (_loaded(spark, root).where(F.col("invoice_date").isNotNull())
         .withColumn("hour", F.hour("invoice_date").cast("int")))
    return _per_invoice(p, "hour").groupBy("hour").agg(F.sum("lines").alias("lines"), F.count("invoice_number").alias("invoices"))


def returns_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Per stock code: lines and units with a negative quantity (returns, write-offs)."""
    p = _loaded(spark, root).where(F.col("quantity") < 0)
    return (p.groupBy("stock_code")
            .agg(F.count(F.lit(1)).alias("return_lines"), F.sum(-F.col("quantity")).cast("long").alias("returned_units")))


# Declared purchase table types as the profile reports them.
PURCHASE_DECLARED_TYPES = {
    "invoice_number": "string", "stock_code": "string", "detail": "string", "quantity": "int",
    "invoice_date": "timestamp", "unit_price": "decimal(8,3)", "customer_id": "int", "country": "string",
}


def purchase_load_profile(spark: SparkSession, root: str) -> DataFrame:
    """Declared type and filled values per column of the loaded purchase table."""
    assert list(PURCHASE_DECLARED_TYPES) == [f.name for f in schemas.PURCHASE.fields]
    return profile(_loaded(spark, root), PURCHASE_DECLARED_TYPES)


# ---------------------------------------------------------------- SQL statements of the same results

_L = f"WITH {staging.CONFORMED_PURCHASES_CTE}"
_V = "(quantity::DECIMAL(18,0) * unit_price)"
_S = f"sum({_V})::DECIMAL(38,3)"

SPEND_BY_COUNTRY_SQL = f"""{_L}
SELECT country, count(*) AS lines, {_S} AS revenue, count(DISTINCT customer_id) AS customers
FROM loaded_purchases GROUP BY country"""

MONTHLY_REVENUE_SQL = f"""{_L}
SELECT strftime(invoice_date, '%Y-%m') AS month, {_S} AS revenue,
       count(DISTINCT invoice_number) AS invoices,
       count(DISTINCT invoice_number) FILTER (WHERE starts_with(invoice_number, 'C')) AS cancelled_invoices
FROM loaded_purchases WHERE invoice_date IS NOT NULL GROUP BY 1"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""{_L}
SELECT row_number() OVER (ORDER BY spend DESC, customer_id ASC)::INTEGER AS rank, customer_id, spend
FROM (SELECT customer_id, {_S} AS spend FROM loaded_purchases WHERE customer_id IS NOT NULL
      GROUP BY customer_id HAVING {_S} IS NOT NULL)
ORDER BY rank LIMIT 10"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""{_L}
SELECT row_number() OVER (ORDER BY revenue DESC, stock_code ASC)::INTEGER AS rank, stock_code, revenue, units
FROM (SELECT stock_code, {_S} AS revenue, sum(quantity)::BIGINT AS units FROM loaded_purchases
      GROUP BY stock_code HAVING {_S} IS NOT NULL)
ORDER BY rank LIMIT 20"""

CANCELLATION_RATE_BY_COUNTRY_SQL = f"""{_L}
SELECT country, invoices, cancelled, CASE WHEN invoices > 0 THEN cancelled::DOUBLE / invoices END AS rate
FROM (SELECT country, count(DISTINCT invoice_number) AS invoices,
             count(DISTINCT invoice_number) FILTER (WHERE starts_with(invoice_number, 'C')) AS cancelled
      FROM loaded_purchases GROUP BY country)"""

INVOICE_TOTALS_SQL = f"""{_L}
SELECT invoice_number, count(*) AS lines, sum(quantity)::BIGINT AS units, {_S} AS total
FROM loaded_purchases WHERE invoice_number IS NOT NULL GROUP BY invoice_number"""

INVOICE_SIZE_PROFILE_SQL = f"""{_L}
SELECT lines, invoices, invoices / sum(invoices) OVER () AS share
FROM (SELECT lines, count(*) AS invoices FROM (
        SELECT invoice_number, count(*) AS lines FROM loaded_purchases
        WHERE invoice_number IS NOT NULL GROUP BY invoice_number) GROUP BY lines)"""

CUSTOMER_ACTIVITY_SQL = f"""{_L}
SELECT customer_id, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
       count(DISTINCT invoice_number) AS invoices, count(*) AS lines, {_S} AS spend
FROM loaded_purchases WHERE customer_id IS NOT NULL GROUP BY customer_id"""

LAPSED_CUSTOMERS_SQL = f"""{_L}
SELECT customer_id, last_purchase, days_inactive FROM (
  SELECT customer_id, max(invoice_date) AS last_purchase,
         date_diff('day', max(invoice_date)::DATE,
                   (SELECT max(invoice_date) FROM loaded_purchases)::DATE)::INTEGER AS days_inactive
  FROM loaded_purchases WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL GROUP BY customer_id)
WHERE days_inactive > 90"""

HOURLY_PURCHASE_PROFILE_SQL = f"""{_L}
SELECT hour(invoice_date)::INTEGER AS hour, count(*) AS lines, count(DISTINCT invoice_number) AS invoices
FROM loaded_purchases WHERE invoice_date IS NOT NULL GROUP BY 1"""

RETURNS_BY_PRODUCT_SQL = f"""{_L}
SELECT stock_code, count(*) AS return_lines, sum(-quantity)::BIGINT AS returned_units
FROM loaded_purchases WHERE quantity < 0 GROUP BY stock_code"""

PURCHASE_LOAD_PROFILE_SQL = f"""{_L}
SELECT column_name, data_type, non_null, rows FROM (
  SELECT 'invoice_number' AS column_name, 'string' AS data_type, count(invoice_number) AS non_null, count(*) AS rows FROM loaded_purchases
  UNION ALL SELECT 'stock_code', 'string', count(stock_code), count(*) FROM loaded_purchases
  UNION ALL SELECT 'detail', 'string', count(detail), count(*) FROM loaded_purchases
  UNION ALL SELECT 'quantity', 'int', count(quantity), count(*) FROM loaded_purchases
  UNION ALL SELECT 'invoice_date', 'timestamp', count(invoice_date), count(*) FROM loaded_purchases
  UNION ALL SELECT 'unit_price', 'decimal(8,3)', count(unit_price), count(*) FROM loaded_purchases
  UNION ALL SELECT 'customer_id', 'int', count(customer_id), count(*) FROM loaded_purchases
  UNION ALL SELECT 'country', 'string', count(country), count(*) FROM loaded_purchases)"""
