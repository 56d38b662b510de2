"""Token archives: the ids of a whole corpus in compressed binary files, in document order.

An archive is a folder of Parquet files. A row is a frame of whole documents: which documents, how
many ids each has, and all their ids as coded by `starling.llm.range_coder` in blocks that decode
alone. `part` and `frame` give the frames' order. Any store that Spark writes to can hold one, and
a lost task rewrites only its own file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.llm import range_coder
from starling.llm.store import documents, new_folder
from starling.llm.tokens import encoder, tokenizer_file

#: Ids in a frame, unless a single document has more.
FRAME = 8 << 20
#: Id that ends each document.
END_ID = 2

FRAMES = "part int, frame int, doc_ids array<long>, lengths array<long>, ids binary"


def with_end(ids: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same documents, each with an id appended."""
    return np.insert(ids, starts[1:], np.uint32(end_id)), starts + np.arange(len(starts))


def write_archive(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Encodes all documents and writes them in ascending doc_id order.

    A null text counts as empty and so has the end id alone. Documents that share a doc_id stand next
    to each other; those without one come first. An empty table gives an archive without frames.
    """
    path = tokenizer_file(tokenizer)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, frame = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, starts = with_end(*encoder(path).encode(batch.column("text").to_pylist()), end_id)
            cuts = np.unique(np.searchsorted(starts, np.arange(0, starts[-1], -(-starts[-1] // -(-starts[-1] // FRAME))))).tolist() if len(starts) > 1 else []
            for a, b in zip(cuts, [*cuts[1:], len(starts) - 1]):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part], pa.int32()),
                        pa.array([frame], pa.int32()),
                        pa.array([batch.column("doc_id")[a:b].to_pylist()], pa.list_(pa.int64())),
                        pa.array([np.diff(starts[a : b + 1])], pa.list_(pa.int64())),
                        pa.array([range_coder.encode(ids[starts[a] : starts[b]])], pa.binary()),
                    ],
                    ["part", "frame", "doc_ids", "lengths", "ids"],
                )
                frame += 1

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(frames, FRAMES).write.parquet(folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of an archive: doc_id, start (ids of all documents before it), and its ids.

    `ids` holds little-endian unsigned 32-bit integers. A damaged block fails the read.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = range_coder.decode(row["ids"]).astype("<u4")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["start"] + starts),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )

    frames = spark.read.schema(FRAMES).parquet(folder)
    sizes = frames.select("part", "frame", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier.orderBy("part")), F.lit(0)).alias("before"))
    starts = sizes.withColumn("within", F.coalesce(F.sum("n").over(earlier.partitionBy("part").orderBy("frame")), F.lit(0)))
    starts = starts.join(parts, "part").select("part", "frame", (F.col("before") + F.col("within")).alias("start"))
    return frames.join(starts, ["part", "frame"]).mapInArrow(decode, "doc_id long, start long, ids binary")


def archived_documents(spark: SparkSession, root: str) -> DataFrame:
    """Writes the documents table as an archive, reads it back, and describes each document from the files."""
    folder = new_folder(spark, "token-archive")
    write_archive(documents(spark, root), folder)
    return read_archive(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
