"""Review reports: counts of fact rows by one dimension, with name filters.

All six warehouse reports are presets of ``count_reviews``.  Filters on member
names are applied to the log side before anything is joined, each side is
collapsed per id first, and the final ranking is a top-k over at most a few
thousand groups, so every shuffle moves per-id or per-member counts rather
than fact rows.  ``count_reviews_in_star`` answers the same question over
written gold tables (fact plus dimensions) by filtering the fact on member
keys and naming the counted keys at the end.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starling.functions.dates import read_day
from starling.operators import keys as keyops
from starling.operators.aggregates import top_k
from starling.plans import star
from starling.session import work_dir

log = logging.getLogger(__name__)

# Member names the report presets filter on: states and Apple operating systems.
THREE_STATES = ["California", "New York", "Texas"]
APPLE_OS = ["Apple iOS", "Apple MacOS"]
EAST_STATES = [
    "Maine", "New Hampshire", "Massachusetts", "Rhode Island", "Connecticut", "New York",
    "New Jersey", "Delaware", "Maryland", "Virginia", "North Carolina", "South Carolina",
    "Georgia", "Florida",
]
WEST_STATES = [
    "Alaska", "Arizona", "California", "Colorado", "Hawaii", "Idaho", "Montana", "Nevada",
    "New Mexico", "Oregon", "Utah", "Washington", "Wyoming",
]
REPORT_LIMIT = 1000


def count_reviews(reviews: DataFrame, logs: DataFrame, by: str | None, where: dict | None = None,
                  limit: int | None = None, ranked: bool = True) -> DataFrame:
    """Fact rows per member of attribute ``by`` among rows whose attributes match ``where``.

    ``where`` maps an attribute to the allowed member names (exact match).  With
    ``by=None`` the result is one row ``total``, 0 when nothing matches.  With
    ``ranked`` the rows come by descending total, ties by name, at most ``limit``.
    """
    filtered = logs
    for attr, names in (where or {}).items():
        filtered = filtered.where(F.col(attr).isin(list(names)))
    if by is None:
        counts = star.pair_counts(reviews, filtered, positive=False)
        return counts.agg(F.coalesce(F.sum("reviews"), F.lit(0)).cast("long").alias("total"))
    counts = star.pair_counts(reviews, filtered, log_by=[by], positive=False).select(
        F.col(by).alias("name"), F.col("reviews").cast("long").alias("total"))
    if not ranked:
        return counts
    return top_k(counts, [F.col("total").desc(), F.col("name").asc()], limit)


def count_reviews_in_star(fact: DataFrame, dims: dict[str, DataFrame], by: str | None,
                          where: dict | None = None, limit: int | None = None,
                          ranked: bool = True, keys: str = "hash") -> DataFrame:
    """``count_reviews`` over a written star: ``fact`` and ``dims`` (attribute -> dimension).

    With hash keys the name filters become literal key lists (the key of a name
    is known without reading the dimension), which Parquet scans of the fact
    can use to skip row groups.  Other keys are matched with a semi-join on the
    filtered dimension, which adaptive execution broadcasts when it is small.
    """
    rows = fact
    for attr, names in (where or {}).items():
        key = star.key_column(attr)
        if keys == "hash":
            rows = rows.where(F.col(key).isin([keyops.hash_key(F.lit(n)) for n in names]))
        else:
            allowed = dims[attr].where(F.col("name").isin(list(names))).select(key)
            rows = rows.join(allowed, key, "left_semi")
    if by is None:
        return rows.agg(F.count(F.lit(1)).alias("total"))
    key = star.key_column(by)
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("total"))
    named = counts.join(dims[by], key, "inner").select("name", "total")
    if not ranked:
        return named
    return top_k(named, [F.col("total").desc(), F.col("name").asc()], limit)


def reviews_in_three_states(spark: SparkSession, root: str) -> DataFrame:
    """One row: reviews written from California, New York or Texas."""
    reviews, logs = star.review_inputs(spark, root)
    return count_reviews(reviews, logs, None, {"location": THREE_STATES})


def apple_reviews_by_os(spark: SparkSession, root: str) -> DataFrame:
    """Reviews from the three states on Apple iOS or Apple MacOS, per operating system."""
    reviews, logs = star.review_inputs(spark, root)
    return count_reviews(reviews, logs, "os", {"location": THREE_STATES, "os": APPLE_OS}, ranked=False)


def chrome_reviews_by_state(spark: SparkSession, root: str) -> DataFrame:
    """States ranked by reviews made in Chrome (Windows and Android logs)."""
    reviews, logs = star.review_inputs(spark, root)
    return count_reviews(reviews, logs, "location", {"browser": ["Chrome"]}, REPORT_LIMIT)


def reviews_by_state_in_year(reviews: DataFrame, logs: DataFrame, year: int,
                             observation: Observation | None = None,
                             date_format: str = "yyyy-MM-dd") -> DataFrame:
    """States ranked by reviews whose log date (read in ``date_format``) falls in ``year``.

    Dates in another layout or impossible dates are not counted.  When an
    ``observation`` is given it records ``unreadable_dates``, the number of fact
    rows whose date did not read, as the result is computed (no extra pass).
    """
    dated = logs.withColumn("day", read_day(F.col("date"), date_format))
    counts = star.pair_counts(reviews, dated, log_by=["location", "day"], positive=False)
    if observation is not None:
        unreadable = F.sum(F.when(F.col("day").isNull(), F.col("reviews")).otherwise(F.lit(0)))
        counts = counts.observe(observation, F.coalesce(unreadable, F.lit(0)).alias("unreadable_dates"))
    per_state = (counts.where(F.year("day") == F.lit(year))
                 .groupBy(F.col("location").alias("name"))
                 .agg(F.sum("reviews").cast("long").alias("total")))
    return top_k(per_state, [F.col("total").desc(), F.col("name").asc()], REPORT_LIMIT)


def state_year_counts_with_unreadable(reviews: DataFrame, logs: DataFrame, year: int,
                                      date_format: str = "yyyy-MM-dd") -> tuple[DataFrame, int]:
    """``reviews_by_state_in_year`` plus the number of fact rows whose date did not read.

    The per-(state, day) counts are computed once and checkpointed (they hold
    one row per state and day), then both answers are read from them.
    """
    work_dir(reviews.sparkSession)
    dated = logs.withColumn("day", read_day(F.col("date"), date_format))
    counts = star.pair_counts(reviews, dated, log_by=["location", "day"], positive=False).checkpoint()
    unreadable = counts.where(F.col("day").isNull()).agg(F.sum("reviews")).first()[0] or 0
    per_state = (counts.where(F.year("day") == F.lit(year))
                 .groupBy(F.col("location").alias("name"))
                 .agg(F.sum("reviews").cast("long").alias("total")))
    return top_k(per_state, [F.col("total").desc(), F.col("name").asc()], REPORT_LIMIT), int(unreadable)


def reviews_by_state_2021(spark: SparkSession, root: str) -> DataFrame:
    """States ranked by reviews whose log date falls in 2021; logs how many dates did not read."""
    reviews, logs = star.review_inputs(spark, root)
    ranked, unreadable = state_year_counts_with_unreadable(reviews, logs, 2021)
    log.info("reviews_by_state_2021: %d fact rows have a log date that does not read as yyyy-MM-dd",
             unreadable)
    return ranked


def devices_east(spark: SparkSession, root: str) -> DataFrame:
    """Devices ranked by reviews from the fourteen eastern states."""
    reviews, logs = star.review_inputs(spark, root)
    return count_reviews(reviews, logs, "device", {"location": EAST_STATES}, REPORT_LIMIT)


def devices_west(spark: SparkSession, root: str) -> DataFrame:
    """Devices ranked by reviews from the thirteen western states."""
    reviews, logs = star.review_inputs(spark, root)
    return count_reviews(reviews, logs, "device", {"location": WEST_STATES}, REPORT_LIMIT)


# ---------------------------------------------------------------- SQL statements of the same results
# DuckDB SQL over the raw tables stating each report.

def _in(names: list[str]) -> str:
    return "(" + ", ".join("'" + n.replace("'", "''") + "'" for n in names) + ")"


def _ranked_sql(by: str, where: str) -> str:
    return f"""WITH {star.FACT_ROWS_CTE}
SELECT {by} AS name, count(*) AS total FROM fact_rows WHERE {where}
GROUP BY {by} ORDER BY total DESC, name ASC LIMIT {REPORT_LIMIT}"""


REVIEWS_IN_THREE_STATES_SQL = f"""WITH {star.FACT_ROWS_CTE}
SELECT count(*) AS total FROM fact_rows WHERE location IN {_in(THREE_STATES)}"""

APPLE_REVIEWS_BY_OS_SQL = f"""WITH {star.FACT_ROWS_CTE}
SELECT os AS name, count(*) AS total FROM fact_rows
WHERE location IN {_in(THREE_STATES)} AND os IN {_in(APPLE_OS)} GROUP BY os"""

CHROME_REVIEWS_BY_STATE_SQL = _ranked_sql("location", "browser = 'Chrome'")

REVIEWS_BY_STATE_2021_SQL = _ranked_sql(
    "location",
    "regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
    "AND year(TRY_STRPTIME(date, '%Y-%m-%d')) = 2021",
)

DEVICES_EAST_SQL = _ranked_sql("device", f"location IN {_in(EAST_STATES)}")

DEVICES_WEST_SQL = _ranked_sql("device", f"location IN {_in(WEST_STATES)}")
