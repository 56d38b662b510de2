"""Review analytics over the fact: coverage, rates, calendars, activity, repeats.

Every aggregate here goes through ``star.pair_counts``: both join sides are
collapsed per id (and the grouping columns) before the join, so the amount of
data shuffled is bounded by distinct ids, not by fact rows, and a hot id or a
prolific reviewer (a few percent of all reviews) is already folded into one row
per task before any exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.dates import read_iso_day
from starling.operators.aggregates import copies
from starling.plans import staging, star
from starling.sources.tables import read_raw


def _rate(positive: str = "positive", total: str = "reviews"):
    return (F.col(positive).cast("double") / F.col(total).cast("double")).alias("positive_rate")


def coverage(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """Rows the fact leaves out, by reason; three rows, always present."""
    r = reviews.groupBy("review_id").agg(F.count(F.lit(1)).alias("r"))
    complete = F.col("location").isNotNull()
    for attr in ("browser", "device", "date", "os"):
        complete = complete & F.col(attr).isNotNull()
    lg = logs.groupBy("log_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(complete, F.lit(1))).alias("c"),
    )
    # NULL ids never match: they stay on their own side of the outer join.
    j = r.join(lg, r["review_id"] == lg["log_id"], "full_outer")
    sums = j.agg(
        F.sum(F.when(F.col("n").isNull(), F.col("r"))).alias("review_no_log"),
        F.sum(F.when((F.col("n") > 0) & (F.col("c") == 0), F.col("r"))).alias("review_null_attribute"),
        F.sum(F.when(F.col("r").isNull(), F.col("n"))).alias("log_no_review"),
    )
    reasons = ["review_no_log", "review_null_attribute", "log_no_review"]
    return sums.unpivot([], reasons, "reason", "rows").select(
        "reason", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def fact_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Reviews and logs the review fact leaves out, by reason."""
    return coverage(*star.review_inputs(spark, root))


ATTRIBUTE_ORDER = ["location", "browser", "device", "date", "os"]


def counts_by_attribute(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """Fact rows per member of each of the five attributes, from one join."""
    counts = star.pair_counts(reviews, logs, log_by=ATTRIBUTE_ORDER)
    stacked = counts.select(
        F.explode(F.array(*[
            F.struct(F.lit(a).alias("attribute"), F.col(a).alias("name")) for a in ATTRIBUTE_ORDER
        ])).alias("m"), "reviews")
    return (stacked.groupBy(F.col("m.attribute").alias("attribute"), F.col("m.name").alias("name"))
            .agg(F.sum("reviews").cast("long").alias("total")))


def review_counts_by_attribute(spark: SparkSession, root: str) -> DataFrame:
    """Review counts by every member of each of the five attributes."""
    return counts_by_attribute(*star.review_inputs(spark, root))


def positive_rate_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Per state: fact rows, positive rows and the positive share."""
    reviews, logs = star.review_inputs(spark, root)
    c = star.pair_counts(reviews, logs, log_by=["location"])
    return c.select(F.col("location").alias("name"), F.col("reviews").cast("long").alias("reviews"),
                    F.col("positive").cast("long").alias("positive"), _rate())


def positive_rate_by_browser_device(spark: SparkSession, root: str) -> DataFrame:
    """Positive share for every browser and device used together."""
    reviews, logs = star.review_inputs(spark, root)
    c = star.pair_counts(reviews, logs, log_by=["browser", "device"])
    return c.select("browser", "device", F.col("reviews").cast("long").alias("reviews"),
                    F.col("positive").cast("long").alias("positive"), _rate())


def _dated_logs(logs: DataFrame) -> DataFrame:
    return logs.withColumn("day", read_iso_day(F.col("date")))


def reviews_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows and positives per calendar month of readable log dates."""
    reviews, logs = star.review_inputs(spark, root)
    c = star.pair_counts(reviews, _dated_logs(logs), log_by=["day"]).where(F.col("day").isNotNull())
    return (c.groupBy(F.date_format("day", "yyyy-MM").alias("month"))
            .agg(F.sum("reviews").cast("long").alias("reviews"),
                 F.sum("positive").cast("long").alias("positive")))


def reviews_per_year_by_os(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows per year of readable log dates and operating system."""
    reviews, logs = star.review_inputs(spark, root)
    c = star.pair_counts(reviews, _dated_logs(logs), log_by=["day", "os"]).where(F.col("day").isNotNull())
    return (c.groupBy(F.year("day").cast("int").alias("year"), "os")
            .agg(F.sum("reviews").cast("long").alias("total")))


def reviews_by_state_and_month(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows and positives per state and calendar month of readable log dates (trend report)."""
    reviews, logs = star.review_inputs(spark, root)
    c = (star.pair_counts(reviews, _dated_logs(logs), log_by=["location", "day"])
         .where(F.col("day").isNotNull()))
    return (c.groupBy(F.col("location").alias("name"), F.date_format("day", "yyyy-MM").alias("month"))
            .agg(F.sum("reviews").cast("long").alias("reviews"),
                 F.sum("positive").cast("long").alias("positive")))


MAIN_DEVICES = {"computer": "Computer", "mobile": "Mobile", "tablet": "Tablet"}


def state_device_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """State-by-device review counts with one column per main device.

    The columns are fixed, so this is a conditional aggregate rather than a
    pivot that would first scan for the distinct devices.
    """
    reviews, logs = star.review_inputs(spark, root)
    c = star.pair_counts(reviews, logs, log_by=["location", "device"])
    main = list(MAIN_DEVICES.values())
    cols = [F.coalesce(F.sum(F.when(F.col("device") == v, F.col("reviews"))), F.lit(0)).cast("long").alias(k)
            for k, v in MAIN_DEVICES.items()]
    other = F.coalesce(F.sum(F.when(~F.col("device").isin(main), F.col("reviews"))), F.lit(0))
    return c.groupBy(F.col("location").alias("name")).agg(*cols, other.cast("long").alias("other_devices"))


def reviewer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per reviewer: fact rows, positives, first and last readable review day."""
    reviews, logs = star.review_inputs(spark, root)
    c = star.pair_counts(reviews, _dated_logs(logs), review_by=["user_id"], log_by=["day"])
    return (c.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.sum("reviews").cast("long").alias("reviews"),
                 F.sum("positive").cast("long").alias("positive"),
                 F.min("day").alias("first_day"), F.max("day").alias("last_day")))


def customer_coverage(spark: SparkSession, root: str) -> DataFrame:
    """One row: distinct purchasers, distinct reviewers in the fact, and customers on both sides."""
    reviews, logs = star.review_inputs(spark, root)
    bought = (staging.load_purchase_table(spark, root).where(F.col("customer_id").isNotNull())
              .select(F.col("customer_id").cast("string").alias("id")).distinct())
    reviewed = (star.pair_counts(reviews, logs, review_by=["user_id"], positive=False)
                .where(F.col("user_id").isNotNull()).select("user_id"))
    people = bought.join(reviewed, bought["id"] == reviewed["user_id"], "full")
    return people.agg(F.count("id").alias("purchasers"), F.count("user_id").alias("reviewers"),
                      F.count_if(F.col("id").isNotNull() & F.col("user_id").isNotNull()).alias("both"))


# ---------------------------------------------------------------- repeats in the raw exports

def _digest(*columns: str):
    """A SHA-256 of the columns' values that keeps NULL apart from empty text."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def repeated_review_ids(spark: SparkSession, root: str) -> DataFrame:
    """Review ids in more than one exported row, with the number of distinct versions."""
    raw = read_raw(spark, root, "movie_review").where(F.col("id_review").isNotNull())
    versions = (raw.groupBy("id_review", _digest("cid", "review_str").alias("version"))
                .agg(F.count(F.lit(1)).alias("n")))
    return (versions.groupBy("id_review").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("rows") > 1))


def reviews_with_many_logs(spark: SparkSession, root: str) -> DataFrame:
    """Log ids (trimmed) with two or more accepted log rows."""
    logs = star.log_side(staging.parse_logs(spark, root)).where(F.col("log_id").isNotNull())
    return logs.groupBy("log_id").agg(F.count(F.lit(1)).alias("logs")).where(F.col("logs") >= 2)


def duplicate_log_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw log rows exported more than once, with the number of copies.

    Rows are counted by digest; only repeated ones carry their document through a shuffle.
    """
    raw = read_raw(spark, root, "log_reviews")
    keyed = raw.withColumn("_digest", _digest(*raw.columns))
    repeated = copies(keyed.select("_digest"))
    return keyed.join(repeated, "_digest").dropDuplicates(["_digest"]).select(*raw.columns, "copies")


def duplicate_purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw purchase lines exported more than once, with the number of copies."""
    return copies(read_raw(spark, root, "user_purchase"))


# ---------------------------------------------------------------- SQL statements of the same results

_W = f"WITH {star.FACT_ROWS_CTE}"
_DAY = "CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_STRPTIME(date, '%Y-%m-%d')::DATE END"

FACT_COVERAGE_SQL = f"""{_W},
r AS (SELECT review_id, count(*) AS n FROM review_side GROUP BY review_id),
l AS (SELECT log_id, count(*) AS n,
             count(*) FILTER (WHERE location IS NOT NULL AND browser IS NOT NULL AND device IS NOT NULL
                                AND date IS NOT NULL AND os IS NOT NULL) AS c
      FROM log_side GROUP BY log_id)
SELECT 'review_no_log' AS reason,
       coalesce((SELECT sum(r.n) FROM r WHERE r.review_id IS NULL
                   OR NOT EXISTS (SELECT 1 FROM l WHERE l.log_id = r.review_id)), 0)::BIGINT AS rows
UNION ALL
SELECT 'review_null_attribute',
       coalesce((SELECT sum(r.n) FROM r JOIN l ON l.log_id = r.review_id WHERE l.c = 0), 0)::BIGINT
UNION ALL
SELECT 'log_no_review',
       coalesce((SELECT sum(l.n) FROM l WHERE l.log_id IS NULL
                   OR NOT EXISTS (SELECT 1 FROM r WHERE r.review_id = l.log_id)), 0)::BIGINT"""

REVIEW_COUNTS_BY_ATTRIBUTE_SQL = f"""{_W}
SELECT 'location' AS attribute, location AS name, count(*) AS total FROM fact_rows GROUP BY location
UNION ALL SELECT 'browser', browser, count(*) FROM fact_rows GROUP BY browser
UNION ALL SELECT 'device', device, count(*) FROM fact_rows GROUP BY device
UNION ALL SELECT 'date', date, count(*) FROM fact_rows GROUP BY date
UNION ALL SELECT 'os', os, count(*) FROM fact_rows GROUP BY os"""

POSITIVE_RATE_BY_STATE_SQL = f"""{_W}
SELECT location AS name, count(*) AS reviews, sum(positive_review)::BIGINT AS positive,
       sum(positive_review)::DOUBLE / count(*) AS positive_rate
FROM fact_rows GROUP BY location"""

POSITIVE_RATE_BY_BROWSER_DEVICE_SQL = f"""{_W}
SELECT browser, device, count(*) AS reviews, sum(positive_review)::BIGINT AS positive,
       sum(positive_review)::DOUBLE / count(*) AS positive_rate
FROM fact_rows GROUP BY browser, device"""

REVIEWS_BY_MONTH_SQL = f"""{_W}
SELECT strftime(d, '%Y-%m') AS month, count(*) AS reviews, sum(positive_review)::BIGINT AS positive
FROM (SELECT *, {_DAY} AS d FROM fact_rows) WHERE d IS NOT NULL GROUP BY 1"""

REVIEWS_BY_STATE_AND_MONTH_SQL = f"""{_W}
SELECT location AS name, strftime(d, '%Y-%m') AS month, count(*) AS reviews,
       sum(positive_review)::BIGINT AS positive
FROM (SELECT *, {_DAY} AS d FROM fact_rows) WHERE d IS NOT NULL GROUP BY 1, 2"""

REVIEWS_PER_YEAR_BY_OS_SQL = f"""{_W}
SELECT year(d)::INTEGER AS year, os, count(*) AS total
FROM (SELECT *, {_DAY} AS d FROM fact_rows) WHERE d IS NOT NULL GROUP BY 1, 2"""

STATE_DEVICE_CROSSTAB_SQL = f"""{_W}
SELECT location AS name,
       count(*) FILTER (WHERE device = 'Computer') AS computer,
       count(*) FILTER (WHERE device = 'Mobile') AS mobile,
       count(*) FILTER (WHERE device = 'Tablet') AS tablet,
       count(*) FILTER (WHERE device NOT IN ('Computer', 'Mobile', 'Tablet')) AS other_devices
FROM fact_rows GROUP BY location"""

REVIEWER_ACTIVITY_SQL = f"""{_W}
SELECT user_id, count(*) AS reviews, sum(positive_review)::BIGINT AS positive,
       min(d) AS first_day, max(d) AS last_day
FROM (SELECT *, {_DAY} AS d FROM fact_rows) WHERE user_id IS NOT NULL GROUP BY user_id"""

CUSTOMER_COVERAGE_SQL = f"""WITH {star.CUSTOMER_CTE}
SELECT (SELECT count(DISTINCT customer_id) FROM loaded_purchases) AS purchasers,
       (SELECT count(DISTINCT user_id) FROM fact_rows) AS reviewers,
       (SELECT count(*) FROM spend s JOIN review_counts r ON s.customer_id = r.user_id) AS both"""

REPEATED_REVIEW_IDS_SQL = """
SELECT id_review, count(*) AS rows, count(DISTINCT (cid, review_str)) AS versions
FROM movie_review WHERE id_review IS NOT NULL GROUP BY id_review HAVING count(*) > 1"""

REVIEWS_WITH_MANY_LOGS_SQL = f"""{_W}
SELECT log_id, count(*) AS logs FROM log_side WHERE log_id IS NOT NULL GROUP BY log_id HAVING count(*) >= 2"""

DUPLICATE_LOG_ROWS_SQL = """
SELECT id_review, log, count(*) AS copies FROM log_reviews GROUP BY ALL HAVING count(*) > 1"""

DUPLICATE_PURCHASE_LINES_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       count(*) AS copies
FROM user_purchase GROUP BY ALL HAVING count(*) > 1"""
