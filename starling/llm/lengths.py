"""Exact histogram of encoded lengths, with what every context limit keeps and cuts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.llm.store import documents, written
from starling.llm.tokens import encoder, tokenizer_file

#: Lengths are summed in ranges this wide first, so that no task sees them all.
RANGE = 1024


def encoded_lengths(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Number of token ids of each document, without special tokens; a null text has none."""
    path = tokenizer_file(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, starts = encoder(path).encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(np.diff(starts))], ["length"])

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "length long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per encoded length, with suffix sums over the longer ones.

    length; documents of that length; documents_longer, which this context limit would cut;
    tokens_longer, all their tokens; share_within, the share of documents that fit (so the first row
    with a share of at least q is the q-quantile); tokens, the total over all documents;
    tokens_kept, the total after cutting every document to `length`. For a limit between two
    lengths, take the next shorter row and add documents_longer for each token above it.
    An empty input gives no rows.
    """
    counts = written(lengths.groupBy("length").agg(F.count("*").alias("documents")), "lengths")  # texts are encoded once
    counts = counts.withColumn("range", F.floor(F.col("length") / RANGE))
    ranges = counts.groupBy("range").agg(F.sum("documents").alias("d"), F.sum(F.col("documents") * F.col("length")).alias("t"))
    above = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranges = ranges.select(
        "range",
        F.coalesce(F.sum("d").over(above), F.lit(0)).alias("d_above"),
        F.coalesce(F.sum("t").over(above), F.lit(0)).alias("t_above"),
        F.sum("d").over(everything).alias("d_all"),
        F.sum("t").over(everything).alias("t_all"),
    )
    longer = Window.partitionBy("range").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        counts.withColumn("d_longer", F.coalesce(F.sum("documents").over(longer), F.lit(0)))
        .withColumn("t_longer", F.coalesce(F.sum(F.col("documents") * F.col("length")).over(longer), F.lit(0)))
        .join(ranges, "range")
        .withColumn("documents_longer", F.col("d_longer") + F.col("d_above"))
        .withColumn("tokens_longer", F.col("t_longer") + F.col("t_above"))
        .select(
            "length",
            "documents",
            "documents_longer",
            "tokens_longer",
            ((F.col("d_all") - F.col("documents_longer")) / F.col("d_all")).alias("share_within"),
            F.col("t_all").alias("tokens"),
            (F.col("t_all") - F.col("tokens_longer") + F.col("documents_longer") * F.col("length")).alias("tokens_kept"),
        )
    )


def document_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """`length_histogram` of the whole documents table."""
    return length_histogram(encoded_lengths(documents(spark, root)))
