"""Stream jobs over the exports under a root folder, run until all present rows are in.

Each job streams the export's files with an ``availableNow`` trigger: every
file present at start is processed in one or more micro-batches, progress is
committed to the checkpoint after each, and the query stops.  Running it again
with the same folders resumes from the checkpoint, so a job can be stopped and
restarted at any point.  The returned DataFrame reads what the stream wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling import schemas
from starling.plans.exports import fresh_folder
from starling.sources.tables import table_path
from starling.streaming import staging_streams as ss


def export_files(spark: SparkSession, root: str, name: str) -> str:
    """Pattern matching the files of export ``name`` under ``root`` (a file or a folder of files).

    A file stream source watches a folder or a pattern, not a single file, so
    the export path is given as a one-match pattern.  A missing export raises
    FileNotFoundError before any stream starts.
    """
    path = table_path(spark, root, name)
    return f"{path[:-1]}[{path[-1]}]"


def _run(start, spark: SparkSession, root: str, name: str, out: str | None) -> str:
    source = export_files(spark, root, name)
    out = out or fresh_folder(spark, f"{name}-stream")
    start(spark, source, out, f"{out}/_checkpoint").awaitTermination()
    return out


def stream_parse_logs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stage the log export as a stream into ``out``; the staged rows written so far.

    As in all jobs here, ``out`` also keeps the progress: another run with the
    same folder takes up only what has arrived since.  Without it a new folder
    is used.
    """
    out = _run(ss.start_log_staging, spark, root, "log_reviews", out)
    return ss.staged_output(spark, out, schemas.STAGED_LOGS)


def stream_classify_reviews(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flag the review export as a stream into ``out``; the staged rows written so far."""
    out = _run(ss.start_review_staging, spark, root, "movie_review", out)
    return ss.staged_output(spark, out, schemas.STAGED_REVIEWS)


def stream_load_purchases(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the purchase export as a stream into ``out``; the typed purchase rows written so far."""
    out = _run(ss.start_purchase_loading, spark, root, "user_purchase", out)
    return ss.staged_output(spark, out, schemas.PURCHASE)


def stream_daily_state_logs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Running log counts per day and state over the log export as a stream into ``out``."""
    out = _run(ss.start_daily_state_counts, spark, root, "log_reviews", out)
    return ss.current_daily_counts(spark, out)


# ---------------------------------------------------------------- SQL statements of the same results

def _sql():
    from starling.plans import staging, star
    daily = f"""WITH {star.FACT_ROWS_CTE}
SELECT d AS day, location, count(*) AS logs FROM (
  SELECT location, CASE WHEN regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                   THEN TRY_STRPTIME(date, '%Y-%m-%d')::DATE END AS d
  FROM log_side) WHERE d IS NOT NULL AND location IS NOT NULL GROUP BY d, location"""
    return staging.PARSE_LOGS_SQL, staging.CLASSIFY_REVIEWS_SQL, staging.LOAD_PURCHASE_TABLE_SQL, daily


STREAM_PARSE_LOGS_SQL, STREAM_CLASSIFY_REVIEWS_SQL, STREAM_LOAD_PURCHASES_SQL, STREAM_DAILY_STATE_LOGS_SQL = _sql()
