"""How customers come back, and how late logs arrive: analyses along the calendar.

Days and months are few however many rows there are, so each job first reduces its
rows to one per customer, day or month and orders only those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.functions.dates import read_iso_day
from starling.functions.text import trim_to_null
from starling.plans import staging, star
from starling.sources.tables import read_parquet_table


def _bought(spark: SparkSession, root: str) -> DataFrame:
    """Loaded lines that are purchases by a known customer at a known time."""
    return staging.load_purchase_table(spark, root).where(
        F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull() & (F.col("quantity") > 0))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per month of first purchase and month since: how many of those customers bought again."""
    month = F.year("invoice_date") * 12 + F.month("invoice_date") - 1
    active = _bought(spark, root).select("customer_id", month.alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    counts = active.join(first, "customer_id").groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"))
    cohorts = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("customers"))
    last = active.agg(F.max("month").alias("last"))  # one row
    grid = (cohorts.join(F.broadcast(last))
            .select("cohort", "customers", F.explode(F.sequence("cohort", "last")).alias("month")))
    name = F.format_string("%04d-%02d", F.expr("cohort div 12").cast("int"), (F.col("cohort") % 12 + 1).cast("int"))
    bought = F.coalesce("active", F.lit(0))
    return grid.join(counts, ["cohort", "month"], "left").select(
        name.alias("cohort"), (F.col("month") - F.col("cohort")).cast("int").alias("months_since"),
        "customers", bought.alias("active"), (bought / F.col("customers")).alias("retention"))


def _dated_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """arrival_no and day of every accepted log with a readable date."""
    arrivals = read_parquet_table(spark, root, "log_arrivals").select(
        F.col("arrival_no").cast("string").alias("id_review"), F.col("log").cast("string").alias("log"))
    logs = staging.accepted_logs(staging.shred_logs(arrivals)).select(
        F.col("log_id").cast("long").alias("arrival_no"), read_iso_day(trim_to_null(F.col("log_date"))).alias("day"))
    return logs.where(F.col("day").isNotNull())


def late_log_share(spark: SparkSession, root: str) -> DataFrame:
    """Per month of the logs' dates, how many logs arrived after a log with a later date.

    A log is late when the first arrival among all later days came before it, so
    one row per day decides about any number of logs.
    """
    logs = _dated_arrivals(spark, root)
    days = logs.groupBy("day").agg(F.min("arrival_no").alias("first"))
    later = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("day", F.min("first").over(later).alias("later_day_began"))
    late = F.coalesce(F.col("arrival_no") > F.col("later_day_began"), F.lit(False))
    return (logs.join(days, "day").groupBy(F.date_format("day", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("logs"), F.count_if(late).alias("late_logs"))
            .withColumn("late_share", F.col("late_logs") / F.col("logs")))


def log_delay_days(spark: SparkSession, root: str) -> DataFrame:
    """Per month of the late logs' dates, the median, 90 % and greatest delay in days behind the latest date that had arrived.

    The first arrivals of the days are as few as days are, so they go to all tasks as one array.
    """
    logs = _dated_arrivals(spark, root)
    began = logs.groupBy("day").agg(F.min("arrival_no").alias("first")).agg(F.collect_list(F.struct("day", "first")).alias("began"))  # one row
    latest = F.array_max(F.transform(F.filter("began", lambda d: d["first"] < F.col("arrival_no")), lambda d: d["day"]))
    late = logs.join(F.broadcast(began)).select("day", F.datediff(latest, "day").alias("delay")).where(F.col("delay") > 0)
    counts = late.groupBy(F.date_format("day", "yyyy-MM").alias("month"), "delay").agg(F.count(F.lit(1)).alias("n"))
    month = Window.partitionBy("month")
    ranked = counts.withColumns({"upto": F.sum("n").over(month.orderBy("delay")), "all": F.sum("n").over(month)})

    def quantile(percent: int) -> Column:
        return F.min(F.when(F.col("upto") * 100 >= F.col("all") * percent, F.col("delay")))

    return ranked.groupBy("month").agg(
        F.sum("n").alias("late_logs"), quantile(50).alias("median_days"), quantile(90).alias("p90_days"), F.max("delay").alias("max_days"))


def purchases_after_reviews(spark: SparkSession, root: str) -> DataFrame:
    """For each dated review by a purchaser, the next purchase on a later day and the days until then.

    Reviews and purchases of a customer are looked up per distinct day, so a review
    that counts many times, or a customer with many lines, adds no work to the search.
    """
    reviews, logs = star.review_inputs(spark, root)
    fact = (star.fact_pairs(reviews, logs).withColumn("review_day", read_iso_day(F.col("date")))
            .where(F.col("review_day").isNotNull() & F.col("user_id").isNotNull())
            .select("review_id", "user_id", "positive_review", "review_day"))
    bought = (_bought(spark, root).groupBy(F.col("customer_id").cast("string").alias("user_id"), F.to_date("invoice_date").alias("day"))
              .agg(F.min("invoice_date").alias("at")))
    asked = fact.select("user_id", F.col("review_day").alias("day")).distinct().join(bought.select("user_id").distinct(), "user_id")
    both = bought.unionByName(asked.withColumn("at", F.lit(None).cast("timestamp_ntz")))
    following = Window.partitionBy("user_id").orderBy("day").rangeBetween(1, Window.unboundedFollowing)
    found = (both.withColumn("number", F.datediff("day", F.lit("1970-01-01").cast("date")))
             .withColumn("next_purchase", F.min("at").over(following.orderBy("number")))
             .where(F.col("at").isNull()).select("user_id", F.col("day").alias("review_day"), "next_purchase"))
    return fact.join(found, ["user_id", "review_day"]).select(
        "review_id", "user_id", "positive_review", "review_day", "next_purchase",
        F.datediff(F.col("next_purchase").cast("date"), F.col("review_day")).alias("days"))


#: The delays as one SQL statement over the arrivals.
LOG_DELAY_DAYS_SQL = f"""WITH log_reviews AS (SELECT arrival_no::VARCHAR AS id_review, log FROM log_arrivals),
{staging.SHREDDED_LOGS_CTE},
dated AS (
  SELECT id_review::BIGINT AS arrival_no, CASE WHEN regexp_matches(d, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_STRPTIME(d, '%Y-%m-%d')::DATE END AS day
  FROM (SELECT id_review, {star._trim_sql("log_date")} AS d FROM shredded_logs WHERE reason IS NULL)
),
delays AS (
  SELECT strftime(day, '%Y-%m') AS month,
         (max(day) OVER (ORDER BY arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - day)::INTEGER AS delay
  FROM dated WHERE day IS NOT NULL
)
SELECT month, count(*) AS late_logs, quantile_disc(delay, 0.5) AS median_days, quantile_disc(delay, 0.9) AS p90_days, max(delay) AS max_days
FROM delays WHERE delay > 0 GROUP BY month"""
