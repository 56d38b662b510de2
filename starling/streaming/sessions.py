"""Sessions of users' events, revised as events arrive in any order.

A session is a run of a user's events that follow each other within a gap. Sessions already stored are
treated like events that last a while: a batch brings single moments, and whatever lies within the gap
of each other becomes one session. So a late event can lengthen a session, join two, or stand alone,
however late it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from starling.operators.keyed_table import KeyedTable
from starling.plans.exports import fresh_folder
from starling.sources.tables import read_parquet_table
from starling.streaming.batches import BATCH
from starling.streaming.jobs import export_files

#: Events of a user less than this apart belong together.
GAP = "INTERVAL 6 HOURS"
SESSION = ["user_id", "session_start", "session_end", "events"]
SESSIONS = StructType([
    StructField("user_id", LongType()), StructField("session_start", TimestampNTZType()), StructField("session_end", TimestampNTZType()),
    StructField("events", LongType()), StructField(BATCH, LongType()),
])


def sessions_table(path: str) -> KeyedTable:
    """The stored sessions by user and start; one that was joined to an earlier session stays with no events."""
    return KeyedTable(path, SESSIONS, ("user_id", "session_start"), BATCH)


def join_spans(spans: DataFrame, *within) -> DataFrame:
    """Spans (columns SESSION) of a user that lie less than the gap apart, joined; only those with equal `within` are compared."""
    by_start = Window.partitionBy("user_id", *within).orderBy("session_start")
    reached = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("session_start") < reached + F.expr(GAP), 0).otherwise(1)
    numbered = spans.select(*SESSION, starts.alias("starts"), *[w.alias(f"within{i}") for i, w in enumerate(within)])
    names = [f"within{i}" for i in range(len(within))]
    number = F.sum("starts").over(Window.partitionBy("user_id", *names).orderBy("session_start").rowsBetween(Window.unboundedPreceding, 0))
    return numbered.withColumn("number", number).groupBy("user_id", *names, "number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("events").alias("events")
    ).select(*SESSION)


def sessionise(events: DataFrame) -> DataFrame:
    """The sessions of a batch of events; rows without a user or time are left out, repeats count.

    Days are joined up first, so that a user with very many events is spread over tasks.
    """
    at = F.col("ts").cast("timestamp_ntz")
    moments = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).groupBy(F.col("user_id").cast("long").alias("user_id"), at.alias("session_start")).agg(
        F.count(F.lit(1)).alias("events")
    )
    return join_spans(join_spans(moments.withColumn("session_end", F.col("session_start")), F.to_date("session_start")))


def merge_events(table: KeyedTable, events: DataFrame, batch_id: int) -> None:
    """Bring a batch of events into the stored sessions; a batch that was brought in before changes nothing."""
    stored = table.read(events.sparkSession)
    if not stored.where(F.col(BATCH) >= batch_id).isEmpty():
        return
    new = sessionise(events)
    old = stored.where(F.col("events") > 0).select(*SESSION).join(new.select("user_id").distinct(), "user_id", "left_semi")
    joined = join_spans(old.unionByName(new))
    was = old.select("user_id", "session_start", F.col("session_end").alias("old_end"), F.col("events").alias("old_events"))
    both = joined.join(was, ["user_id", "session_start"], "full")
    changed = both.where(~F.col("events").eqNullSafe(F.col("old_events")))
    table.merge(changed.select(
        "user_id", "session_start", F.coalesce("session_end", "old_end").alias("session_end"),
        F.coalesce("events", F.lit(0)).alias("events"), F.lit(batch_id).cast("long").alias(BATCH),
    ))


def stream_user_sessions(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int = 1000) -> DataFrame:
    """Group the events under `root` into sessions as a stream into `out`; the sessions so far.

    `out` also keeps the progress: another run with the same folder takes up only what has arrived since.
    """
    source = export_files(spark, root, "events")
    out = out or fresh_folder(spark, "sessions")
    table = sessions_table(f"{out}/table")
    events = spark.readStream.schema(read_parquet_table(spark, root, "events").schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    query = events.writeStream.foreachBatch(lambda batch, number: merge_events(table, batch, number)).option("checkpointLocation", f"{out}/_checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()
    return table.read(spark).where(F.col("events") > 0).select(*SESSION)


#: The same result as one SQL statement over all events.
STREAM_USER_SESSIONS_SQL = """
WITH ordered AS (
  SELECT user_id, ts::TIMESTAMP AS ts, lag(ts::TIMESTAMP) OVER (PARTITION BY user_id ORDER BY ts) AS before
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
numbered AS (
  SELECT user_id, ts, sum(CASE WHEN ts < before + INTERVAL 6 HOUR THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS n
  FROM ordered
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events FROM numbered GROUP BY user_id, n"""
