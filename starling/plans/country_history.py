"""The history of each customer's country, with what happened while each country held.

Purchases and reviews are reduced to one row per customer and day. Running over a customer's days in
order then tells which country held on each, so finding the period of a purchase or review takes no
join by ranges, and a customer with very many lines has no more rows than days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.functions.dates import read_iso_day
from starling.functions.text import trim_to_null
from starling.plans import staging, star
from starling.plans.exports import fresh_folder
from starling.plans.published import publish
from starling.sources.tables import read_parquet_table


def country_periods(purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per customer and period with one country: valid_from, valid_to, amount and reviews.

    `purchases` are loaded lines with their line_no, `reviews` counts reviews by user_id (text) and day.
    The last line of a day that names a country decides for the day. A period ends the day before the
    next country begins; the latest has no end. Purchases and reviews before the first known country
    belong to no period.
    """
    country = trim_to_null(F.col("country"))
    line = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
    bought = purchases.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull()).groupBy(
        F.col("customer_id").cast("string").alias("who"), F.to_date("invoice_date").alias("day")
    ).agg(F.max_by(country, F.when(country.isNotNull(), F.col("line_no"))).alias("country"), F.sum(line).alias("amount"))
    seen = reviews.select(F.col("user_id").alias("who"), "day", F.lit(None).cast("string").alias("country"), F.lit(None).cast("decimal(38,3)").alias("amount"), "reviews")
    days = bought.withColumn("reviews", F.lit(0).cast("long")).unionByName(seen).groupBy("who", "day").agg(
        F.max("country").alias("country"), F.sum("amount").alias("amount"), F.sum("reviews").alias("reviews")
    )
    by_day = Window.partitionBy("who").orderBy("day")
    before = F.last("country", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.col("country").isNotNull() & ~F.col("country").eqNullSafe(before)
    dated = days.withColumn("begins", F.when(begins, F.col("day")))
    dated = dated.withColumn("valid_from", F.last("begins", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    periods = dated.where(F.col("valid_from").isNotNull()).groupBy("who", "valid_from").agg(
        F.max(F.when(F.col("begins").isNotNull(), F.col("country"))).alias("country"), F.sum("amount").cast("decimal(38,3)").alias("amount"), F.sum("reviews").alias("reviews")
    )
    ends = F.date_sub(F.lead("valid_from").over(Window.partitionBy("who").orderBy("valid_from")), 1)
    return periods.select(F.col("who").cast("int").alias("customer_id"), "country", "valid_from", ends.alias("valid_to"), "amount", "reviews")


def customer_country_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the country history of the customers in the latest purchase export, with their reviews."""
    export = read_parquet_table(spark, root, "user_purchase_next")
    purchases = staging.conform_purchases(export, keep=("line_no",)).where(F.col("reason").isNull())
    reviews, logs = star.review_inputs(spark, root)
    counts = star.pair_counts(reviews, logs, ["user_id"], ["date"], positive=False)
    dated = counts.withColumn("day", read_iso_day(F.col("date"))).where(F.col("user_id").isNotNull() & F.col("day").isNotNull())
    return publish(country_periods(purchases, dated), target or fresh_folder(spark, "country-history"))


#: The same result as one SQL statement: periods first, then purchases and reviews by range joins.
CUSTOMER_COUNTRY_HISTORY_SQL = f"""WITH {star.FACT_ROWS_CTE},
{staging.CONFORMED_PURCHASES_CTE.replace("raw_country\n  FROM user_purchase", "raw_country, line_no\n  FROM user_purchase_next")},
lines AS (
  SELECT *, invoice_date::DATE AS day, {star._trim_sql("country")} AS place FROM conformed_purchases
  WHERE reason IS NULL AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
),
days AS (SELECT customer_id, day, arg_max(place, line_no) AS country FROM lines WHERE place IS NOT NULL GROUP BY ALL),
changes AS (
  SELECT *, lag(country) OVER (PARTITION BY customer_id ORDER BY day) AS before FROM days
),
periods AS (
  SELECT customer_id, country, day AS valid_from, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS until
  FROM changes WHERE before IS DISTINCT FROM country
),
spent AS (
  SELECT p.customer_id, valid_from, sum(quantity::DECIMAL(18,0) * unit_price)::DECIMAL(38,3) AS amount
  FROM periods p JOIN lines l ON l.customer_id = p.customer_id AND day >= valid_from AND (until IS NULL OR day < until) GROUP BY ALL
),
dated AS (
  SELECT user_id, TRY_STRPTIME(date, '%Y-%m-%d')::DATE AS day FROM fact_rows WHERE regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
),
reviewed AS (
  SELECT p.customer_id, valid_from, count(*) AS reviews
  FROM periods p JOIN dated d ON d.user_id = p.customer_id::VARCHAR AND day >= valid_from AND (until IS NULL OR day < until) GROUP BY ALL
)
SELECT customer_id, country, valid_from, (until - INTERVAL 1 DAY)::DATE AS valid_to, amount, coalesce(reviews, 0) AS reviews
FROM periods LEFT JOIN spent USING (customer_id, valid_from) LEFT JOIN reviewed USING (customer_id, valid_from)"""
