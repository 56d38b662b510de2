"""One current log per review, kept up to date as logs arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starling import schemas
from starling.functions.text import trim_to_null
from starling.operators.keyed_table import KeyedTable
from starling.plans import staging
from starling.plans.exports import fresh_folder
from starling.streaming.jobs import export_files

ARRIVALS = StructType([StructField("arrival_no", LongType()), *schemas.RAW_SCHEMAS["log_reviews"].fields])
CURRENT_LOGS = StructType([StructField("log_id", StringType()), StructField("arrival_no", LongType()), *[f for f in schemas.STAGED_LOGS.fields if f.name != "log_id"]])


def current_logs_table(path: str) -> KeyedTable:
    """The stored table: the latest accepted log of each review, by arrival number."""
    return KeyedTable(path, CURRENT_LOGS, ("log_id",), "arrival_no")


def merge_arrivals(table: KeyedTable, arrivals: DataFrame) -> None:
    """Merge a batch of arrived logs (arrival_no, id_review, log) into the table.

    Refused logs and logs without a review id change nothing. The id is trimmed; the other columns are
    those of the latest log, also where they are NULL.
    """
    # The arrival number takes the id's way through the parser, which carries no other columns.
    numbered = arrivals.select(F.to_json(F.struct("arrival_no", "id_review")).alias("id_review"), "log")
    accepted = staging.accepted_logs(staging.shred_logs(numbered))
    came = F.from_json("log_id", "arrival_no long, id_review string")
    rows = accepted.withColumn("came", came).withColumns({"log_id": trim_to_null(F.col("came.id_review")), "arrival_no": F.col("came.arrival_no")})
    table.merge(rows.where(F.col("log_id").isNotNull()))


def current_review_logs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the log arrivals under `root` as a stream into the table in `out`; the current log of each review.

    `out` also keeps the progress: another run with the same folder takes up only what has arrived since.
    """
    source = export_files(spark, root, "log_arrivals")
    out = out or fresh_folder(spark, "current-logs")
    table = current_logs_table(f"{out}/table")
    arrivals = spark.readStream.schema(ARRIVALS).parquet(source)
    query = arrivals.writeStream.foreachBatch(lambda batch, _: merge_arrivals(table, batch)).option("checkpointLocation", f"{out}/_checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()
    return table.read(spark)


#: The same result as one SQL statement over the arrivals.
CURRENT_REVIEW_LOGS_SQL = f"""WITH log_reviews AS (SELECT arrival_no || ' ' || coalesce(id_review, '') AS id_review, log FROM log_arrivals),
{staging.SHREDDED_LOGS_CTE},
accepted AS (
  SELECT trim(regexp_replace(log_id, '^[0-9]+ ', ''), E' \\t\\n\\r') AS log_id, split_part(log_id, ' ', 1)::BIGINT AS arrival_no,
         log_date, device, os, location, ip, phone_number, browser
  FROM shredded_logs WHERE reason IS NULL
)
SELECT * FROM accepted WHERE log_id <> '' QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY arrival_no DESC) = 1"""
