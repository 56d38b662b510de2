"""Staging as Structured Streaming jobs: the batch staging code applied to each micro-batch.

Sources are folders (or glob patterns) of Parquet files that arrive over time.
Progress lives in the checkpoint folder, so a stopped job resumes after the
last committed micro-batch; outputs are written per batch id
(``starling.streaming.batches``), so a replayed micro-batch replaces its own
output and no row is lost or written twice.  The transformations are the same
functions the batch jobs use, so the streamed result equals the batch result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from starling import schemas
from starling.functions.dates import read_iso_day
from starling.operators.keyed_table import KeyedTable
from starling.plans import staging, star
from starling.streaming.batches import BATCH, read_batches, write_batch


def read_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw export files under ``source`` as a stream, with the declared raw schema."""
    reader = spark.readStream.schema(schemas.RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source).select([f.name for f in schemas.RAW_SCHEMAS[name].fields])


def _start(df: DataFrame, sink, checkpoint: str, output_mode: str = "append",
           available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.foreachBatch(sink).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _split_sink(outputs: dict):
    """A micro-batch sink that writes several derived tables from one cached batch."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for table_dir, derive in outputs.items():
                write_batch(derive(batch), table_dir, batch_id)
        finally:
            batch.unpersist()
    return sink


def start_log_staging(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, **trigger) -> StreamingQuery:
    """Stage logs continuously into ``out_dir/staged``; refused logs into ``out_dir/rejects``."""
    shredded = staging.shred_logs(read_stream(spark, source, "log_reviews", max_files_per_trigger))
    sink = _split_sink({f"{out_dir}/staged": staging.accepted_logs,
                        f"{out_dir}/rejects": staging.rejected_logs})
    return _start(shredded, sink, checkpoint, **trigger)


def start_review_staging(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, **trigger) -> StreamingQuery:
    """Flag reviews continuously into ``out_dir/staged``."""
    staged = staging.classify(read_stream(spark, source, "movie_review", max_files_per_trigger))
    sink = _split_sink({f"{out_dir}/staged": lambda b: b})
    return _start(staged, sink, checkpoint, **trigger)


def start_purchase_loading(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, **trigger) -> StreamingQuery:
    """Load purchase lines continuously into ``out_dir/staged``; refused lines into ``out_dir/rejects``."""
    conformed = staging.conform_purchases(read_stream(spark, source, "user_purchase", max_files_per_trigger))
    sink = _split_sink({f"{out_dir}/staged": staging.loaded_purchases,
                        f"{out_dir}/rejects": staging.refused_purchases})
    return _start(conformed, sink, checkpoint, **trigger)


def start_daily_state_counts(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                             max_files_per_trigger: int | None = None, **trigger) -> StreamingQuery:
    """Running accepted-log counts per day and state, revised as late logs arrive.

    A streaming aggregation in update mode: each micro-batch emits the new
    running count of every (day, location) it touched, and the state store in
    the checkpoint carries the counts across restarts.  There is no watermark,
    because late logs must count however late they are; the state holds one
    small row per day and state, so it stays bounded by the calendar, not by
    the number of logs.
    """
    logs = star.log_side(staging.accepted_logs(
        staging.shred_logs(read_stream(spark, source, "log_reviews", max_files_per_trigger))))
    dated = (logs.select(read_iso_day(F.col("date")).alias("day"), "location")
             .where(F.col("day").isNotNull() & F.col("location").isNotNull()))
    daily = dated.groupBy("day", "location").agg(F.count(F.lit(1)).alias("logs"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        _daily_counts(out_dir).merge(batch.withColumn(BATCH, F.lit(batch_id).cast("long")))

    return _start(daily, sink, checkpoint, output_mode="update", **trigger)


DAILY_COUNTS = StructType([
    StructField("day", DateType(), True),
    StructField("location", StringType(), True),
    StructField("logs", LongType(), True),
])


def _daily_counts(out_dir: str) -> KeyedTable:
    columns = StructType([*DAILY_COUNTS.fields, StructField(BATCH, LongType(), True)])
    return KeyedTable(f"{out_dir}/counts", columns, ("day", "location"), BATCH)


def current_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest running count of every (day, location) emitted so far."""
    return _daily_counts(out_dir).read(spark).drop(BATCH)


def staged_output(spark: SparkSession, out_dir: str, schema, part: str = "staged") -> DataFrame:
    """Rows written so far by a staging stream."""
    return read_batches(spark, f"{out_dir}/{part}", schema)
