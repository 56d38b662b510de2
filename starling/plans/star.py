"""Star schema: five review dimensions, the review fact and the customer summary.

The fact pairs each staged review row with each accepted log row of the same id
(ids compared as text after trimming; repeats multiply).  Log attributes are
trimmed with empty as NULL, and a pair whose log has a NULL attribute is left
out, because it cannot resolve to a member of every dimension.

Keys default to hash keys (see ``starling.operators.keys``), so the fact gets
its keys by hashing the attribute names: no join against the dimensions, one
shuffle (reviews to logs) for the whole fact.  Aggregate reports never build the
pairs at all: both sides are first collapsed per id and the counts multiplied
(``pair_counts``), which keeps a hot id from exploding the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling import schemas
from starling.functions.text import trim_to_null
from starling.operators import keys as keyops
from starling.plans import staging

# Attribute name -> staged log column, in fact column order.
ATTRIBUTES = {"location": "location", "browser": "browser", "device": "device", "date": "log_date", "os": "os"}


def key_column(attribute: str) -> str:
    return schemas.DIMENSIONS[attribute][2]


# ---------------------------------------------------------------- conformed sides

def review_side(staged_reviews: DataFrame) -> DataFrame:
    """Staged reviews with ids trimmed (empty as NULL)."""
    return staged_reviews.select(
        trim_to_null(F.col("review_id")).alias("review_id"),
        trim_to_null(F.col("user_id")).alias("user_id"),
        F.col("positive_review"),
    )


def log_side(staged_logs: DataFrame) -> DataFrame:
    """Accepted logs with id and the five attributes trimmed, empty as NULL."""
    return staged_logs.select(
        trim_to_null(F.col("log_id")).alias("log_id"),
        *[trim_to_null(F.col(col)).alias(attr) for attr, col in ATTRIBUTES.items()],
    )


def complete_logs(logs: DataFrame) -> DataFrame:
    """Log-side rows that can enter the fact: an id and all five attributes."""
    cond = F.col("log_id").isNotNull()
    for attr in ATTRIBUTES:
        cond = cond & F.col(attr).isNotNull()
    return logs.where(cond)


# ---------------------------------------------------------------- dimensions

def dimension(logs: DataFrame, attribute: str, keys: str = "hash") -> DataFrame:
    """``(<attr>_id, name)``: one row per distinct trimmed value among accepted logs.

    NULL is a member when any accepted log has it; members that no review uses
    are kept.  ``logs`` is the output of ``log_side``.
    """
    return keyops.with_keys(logs.select(F.col(attribute).alias("name")), key_column(attribute), keys)


def dimension_from_exports(spark: SparkSession, root: str, attribute: str, keys: str = "hash") -> DataFrame:
    """Dimension ``attribute`` over the accepted logs of the raw log export under ``root``."""
    return dimension(log_side(staging.parse_logs(spark, root)), attribute, keys)


def dim_device(spark: SparkSession, root: str) -> DataFrame:
    """Device dimension over the accepted logs of the raw log export under ``root``."""
    return dimension_from_exports(spark, root, "device")


def dim_os(spark: SparkSession, root: str) -> DataFrame:
    """Operating-system dimension over the accepted logs under ``root``."""
    return dimension_from_exports(spark, root, "os")


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension (log date text, unparsed) over the accepted logs under ``root``."""
    return dimension_from_exports(spark, root, "date")


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    """Location dimension over the accepted logs under ``root``."""
    return dimension_from_exports(spark, root, "location")


def dim_browser(spark: SparkSession, root: str) -> DataFrame:
    """Browser dimension over the accepted logs under ``root``."""
    return dimension_from_exports(spark, root, "browser")


# ---------------------------------------------------------------- fact

FACT_COLUMNS = [f.name for f in schemas.REVIEW_FACT.fields]


def fact_pairs(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """Every (review row, complete log row) pair with equal ids, attribute names kept."""
    r = reviews.where(F.col("review_id").isNotNull())
    return r.join(complete_logs(logs), r["review_id"] == F.col("log_id"), "inner").drop("log_id")


def build_fact(reviews: DataFrame, logs: DataFrame, dims: dict[str, DataFrame] | None = None,
               keys: str = "hash") -> DataFrame:
    """The review fact.  With hash keys the keys are computed from the names;
    with dense keys each attribute is joined to its (small) dimension ``dims``."""
    pairs = fact_pairs(reviews, logs)
    if keys == "hash":
        cols = [keyops.hash_key(F.col(a)).alias(key_column(a)) for a in ATTRIBUTES]
        return pairs.select("review_id", "user_id", "positive_review", *cols)
    if dims is None:
        dims = {a: dimension(logs, a, keys) for a in ATTRIBUTES}
    for attr in ATTRIBUTES:
        dim = dims[attr].withColumnRenamed("name", f"_{attr}_name")
        pairs = pairs.join(dim, pairs[attr] == dim[f"_{attr}_name"], "inner")
    return pairs.select(*FACT_COLUMNS)


def review_fact(spark: SparkSession, root: str) -> DataFrame:
    """Review fact from the raw review and log exports under ``root``."""
    reviews = review_side(staging.classify_reviews(spark, root))
    logs = log_side(staging.parse_logs(spark, root))
    return build_fact(reviews, logs)


# ---------------------------------------------------------------- aggregated pairs

def pair_counts(reviews: DataFrame, logs: DataFrame, review_by=(), log_by=(),
                positive: bool = True) -> DataFrame:
    """Fact row counts grouped by review columns ``review_by`` and log attributes ``log_by``.

    Output: the grouping columns, ``reviews`` (fact rows) and, with
    ``positive``, the sum of positive_review over them.  Equal to grouping the
    fact, but each side is aggregated per id first (map-side partial
    aggregation), so the join moves one row per id and attribute combination
    instead of every pair.  Without ``positive`` the review text is never read.
    """
    review_by, log_by = list(review_by), list(log_by)
    review_aggs = [F.count(F.lit(1)).alias("_r")]
    if positive:
        review_aggs.append(F.sum("positive_review").alias("_p"))
    r = reviews.where(F.col("review_id").isNotNull()).groupBy("review_id", *review_by).agg(*review_aggs)
    lg = (complete_logs(logs).groupBy("log_id", *log_by).agg(F.count(F.lit(1)).alias("_l")))
    joined = r.join(lg, r["review_id"] == lg["log_id"], "inner")
    group = review_by + log_by
    totals = [F.sum(F.col("_r") * F.col("_l")).alias("reviews")]
    if positive:
        totals.append(F.sum(F.col("_p") * F.col("_l")).alias("positive"))
    return joined.groupBy(*group).agg(*totals)


def review_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Conformed review and log sides from the raw exports under ``root``."""
    return (review_side(staging.classify_reviews(spark, root)),
            log_side(staging.parse_logs(spark, root)))


# ---------------------------------------------------------------- customer

def spend_per_customer(purchases: DataFrame, price: str = "truncate", *more: Column) -> DataFrame:
    """``(customer_id, amount_spent)`` over loaded purchases with a customer, then any ``more`` aggregates of them.

    ``truncate`` multiplies the quantity by the price truncated toward zero to
    whole units, as longs (no 32-bit wrap); ``exact`` keeps three decimals.
    Lines with a NULL quantity or price add nothing; a customer with none has
    NULL spend.
    """
    if price == "truncate":
        unit = F.col("unit_price").cast("long")  # a decimal-to-integer cast truncates toward zero
        line = F.col("quantity").cast("long") * unit
        total = F.sum(line)
    elif price == "exact":
        line = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
        total = F.sum(line).cast("decimal(38,3)")
    else:
        raise ValueError(f"price must be 'truncate' or 'exact', got {price!r}")
    return (purchases.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(total.alias("amount_spent"), *more))


def summarise_customers(purchases: DataFrame, reviews: DataFrame, logs: DataFrame,
                        price: str = "truncate") -> DataFrame:
    """Customers with both a purchase and a fact row: spend and review counts."""
    spend = spend_per_customer(purchases, price).select(
        F.col("customer_id").cast("string").alias("customer_id"), "amount_spent")
    counts = pair_counts(reviews, logs, review_by=["user_id"]).where(F.col("user_id").isNotNull())
    joined = spend.join(counts, spend["customer_id"] == counts["user_id"], "inner")
    return joined.select(
        "customer_id", "amount_spent",
        F.col("positive").cast("long").alias("num_pos_reviews"),
        F.col("reviews").cast("long").alias("num_reviews"),
    )


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Customer table (whole-unit prices) from the three raw exports under ``root``."""
    reviews, logs = review_inputs(spark, root)
    return summarise_customers(staging.load_purchase_table(spark, root), reviews, logs, "truncate")


def customer_summary_exact(spark: SparkSession, root: str) -> DataFrame:
    """Customer table with exact three-decimal spend."""
    reviews, logs = review_inputs(spark, root)
    return summarise_customers(staging.load_purchase_table(spark, root), reviews, logs, "exact")


# ---------------------------------------------------------------- SQL statements of the same results
# DuckDB SQL (raw tables as views) for the fact rows with member names; keys are
# left out because their values are open.  Reports and tests build on it.

def _trim_sql(c: str) -> str:
    return f"nullif(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '')"


FACT_ROWS_CTE = f"""{staging.STAGED_REVIEWS_CTE},
{staging.SHREDDED_LOGS_CTE},
review_side AS (
  SELECT {_trim_sql('review_id')} AS review_id, {_trim_sql('user_id')} AS user_id, positive_review
  FROM staged_reviews
),
log_side AS (
  SELECT {_trim_sql('log_id')} AS log_id, {_trim_sql('location')} AS location,
         {_trim_sql('browser')} AS browser, {_trim_sql('device')} AS device,
         {_trim_sql('log_date')} AS date, {_trim_sql('os')} AS os
  FROM shredded_logs WHERE reason IS NULL
),
fact_rows AS (
  SELECT r.review_id, r.user_id, r.positive_review, l.location, l.browser, l.device, l.date, l.os
  FROM review_side r JOIN log_side l ON r.review_id = l.log_id
  WHERE l.location IS NOT NULL AND l.browser IS NOT NULL AND l.device IS NOT NULL
    AND l.date IS NOT NULL AND l.os IS NOT NULL
)"""

CUSTOMER_CTE = f"""{FACT_ROWS_CTE},
{staging.CONFORMED_PURCHASES_CTE},
spend AS (
  SELECT CAST(customer_id AS VARCHAR) AS customer_id,
         CAST(sum(CAST(quantity AS BIGINT) * CAST(trunc(unit_price) AS BIGINT)) AS BIGINT) AS amount_spent,
         CAST(sum(CAST(quantity AS DECIMAL(18,0)) * unit_price) AS DECIMAL(38,3)) AS exact_spent
  FROM loaded_purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
),
review_counts AS (
  SELECT user_id, CAST(sum(positive_review) AS BIGINT) AS num_pos_reviews, count(*) AS num_reviews
  FROM fact_rows WHERE user_id IS NOT NULL GROUP BY user_id
)"""

CUSTOMER_SUMMARY_SQL = f"""WITH {CUSTOMER_CTE}
SELECT s.customer_id, s.amount_spent, r.num_pos_reviews, r.num_reviews
FROM spend s JOIN review_counts r ON s.customer_id = r.user_id"""

CUSTOMER_SUMMARY_EXACT_SQL = f"""WITH {CUSTOMER_CTE}
SELECT s.customer_id, s.exact_spent AS amount_spent, r.num_pos_reviews, r.num_reviews
FROM spend s JOIN review_counts r ON s.customer_id = r.user_id"""
