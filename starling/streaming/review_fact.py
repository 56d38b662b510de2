"""The review fact built while reviews and their logs arrive apart.

Both exports are streams that are joined by review id. Rows without a partner wait in the join's state,
which lies in the checkpoint: a log may belong to a review however long ago it came, and every further
log of a review makes another row, so no row can be let go. With many rows, let the session keep that
state on disk (``spark.sql.streaming.stateStore.providerClass``, the RocksDB provider).

New pairs are appended to the stored fact under their batch, with hash keys for the five attributes, and
the names behind the keys are added to the dimensions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starling import schemas
from starling.operators import keys as keyops
from starling.operators.keyed_table import KeyedTable
from starling.plans import staging, star
from starling.plans.exports import fresh_folder
from starling.streaming.batches import BATCH, read_batches, write_batch
from starling.streaming.jobs import export_files
from starling.streaming.staging_streams import read_stream

MEMBERS = StructType([StructField("attribute", StringType()), StructField("name", StringType()), StructField(BATCH, LongType())])


def _members(out: str) -> KeyedTable:
    return KeyedTable(f"{out}/members", MEMBERS, ("attribute", "name"), BATCH)


def dimension(spark: SparkSession, out: str, attribute: str) -> DataFrame:
    """One of the five dimensions as it has grown so far: its key and name."""
    names = _members(out).read(spark).where(F.col("attribute") == attribute)
    return keyops.with_keys(names.select("name"), star.key_column(attribute))


def start_review_fact(spark: SparkSession, reviews: str, logs: str, out: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Join the review and log files that have arrived, add the new pairs to the fact in `out`, and stop."""
    review_side = star.review_side(staging.classify(read_stream(spark, reviews, "movie_review", max_files_per_trigger)))
    log_side = star.log_side(staging.accepted_logs(staging.shred_logs(read_stream(spark, logs, "log_reviews", max_files_per_trigger))))

    def add(pairs: DataFrame, batch_id: int) -> None:
        pairs.persist()
        try:
            columns = [keyops.hash_key(F.col(a)).alias(star.key_column(a)) for a in star.ATTRIBUTES]
            write_batch(pairs.select("review_id", "user_id", "positive_review", *columns), f"{out}/fact", batch_id)
            each = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("name")) for a in star.ATTRIBUTES]))
            _members(out).merge(pairs.select(each.alias("m")).select("m.*", F.lit(batch_id).cast("long").alias(BATCH)).distinct())
        finally:
            pairs.unpersist()

    joined = star.fact_pairs(review_side, log_side)
    return joined.writeStream.foreachBatch(add).option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start()


def current_fact(spark: SparkSession, out: str) -> DataFrame:
    """The fact so far, with the names that its dimensions hold for the keys."""
    fact = read_batches(spark, f"{out}/fact", schemas.REVIEW_FACT)
    named = [(dimension(spark, out, a).withColumnRenamed("name", "log_date" if a == "date" else a), star.key_column(a)) for a in star.ATTRIBUTES]
    return reduce(lambda rows, dim: rows.join(dim[0], dim[1]), named, fact).select(
        "review_id", "user_id", "positive_review", "location", "browser", "device", "log_date", "os"
    )


def stream_review_fact(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the fact from the exports under `root` as streams into `out`; the fact so far.

    `out` also keeps the progress and the rows that wait for a partner: another run with the same
    folder takes up only what has arrived since.
    """
    sources = [export_files(spark, root, name) for name in ("movie_review", "log_reviews")]
    out = out or fresh_folder(spark, "streamed-fact")
    start_review_fact(spark, *sources, out).awaitTermination()
    return current_fact(spark, out)


#: The same result as one SQL statement over both exports.
STREAM_REVIEW_FACT_SQL = f"""WITH {star.FACT_ROWS_CTE}
SELECT review_id, user_id, positive_review, location, browser, device, date AS log_date, os FROM fact_rows"""
