"""Exact top-k search by inner product, through distributed histogram selection.

Every query is scored against every vector, in blocks of both. No scores are kept or sorted: each pass
only counts them in a histogram per query, and the next pass looks at the one bar that holds the k-th
best score, until that bar is a single value. A last pass returns the scores above it, and as many
of those equal to it as are needed, smallest id first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.llm.store import written
from starling.sources.tables import read_parquet_table

#: Bars of a histogram, and rows in a block of queries or of vectors.
BARS, QUERY_BLOCK, VECTOR_BLOCK = 1024, 512, 4096

BLOCKS = "ids binary, matrix binary"


def whole_number_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """id and vector with each component x as floor(scale * x), in double precision.

    Rows with a null id or vector, or with a null or non-finite component, are left out.
    """
    x = F.col("vector")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return vectors.filter(F.col("id").isNotNull() & x.isNotNull() & sound).select(
        F.col("id").cast("long"), F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double")).alias("vector")
    )


def _blocks(vectors: DataFrame, width: int, rows: int) -> DataFrame:
    """Rows of up to `rows` vectors as one matrix; shorter vectors are filled up with zeros."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            filled = np.arange(width) < pc.list_value_length(column).to_numpy()[:, None]
            matrix = np.zeros(filled.shape)
            matrix[filled] = column.flatten().to_numpy()
            ids = batch.column("id").to_numpy()
            for a in range(0, len(ids), rows):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[a : a + rows].tobytes()], pa.binary()), pa.array([matrix[a : a + rows].tobytes()], pa.binary())], ["ids", "matrix"]
                )

    return vectors.select("id", "vector").mapInArrow(gather, BLOCKS)


def _matrix(row: dict, side: str) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row[f"{side}ids"], np.int64)
    return ids, np.frombuffer(row[f"{side}matrix"], np.float64).reshape(len(ids), -1)


def _scores(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids, and a row of scores per query; a query's own row scores minus infinity."""
    queries, q = _matrix(row, "q_")
    ids, v = _matrix(row, "")
    if float(np.abs(q).sum(axis=1).max(initial=0)) * float(np.abs(v).max(initial=0)) < 2**53:
        scores = q @ v.T
    else:  # too large for exact sums of doubles
        scores = (q.astype(np.int64) @ v.T.astype(np.int64)).astype(np.float64)
    order = np.argsort(ids, kind="stable")
    first, last = (np.searchsorted(ids[order], queries, side) for side in ("left", "right"))
    for i in np.flatnonzero(first < last):
        scores[i, order[first[i] : last[i]]] = -np.inf
    return queries, ids, scores


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k highest inner products of each query with the vectors of other ids.

    Both tables hold id and vector, the components whole numbers. Returns query_id, rank from 1, vec_id
    and score; ties go to the smaller vec_id. A query with fewer than k others gets them all.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v))
    width, longest = vectors.select(F.max(F.size("vector")), F.max(norm)).first()
    width, reach = max(width or 0, queries.select(F.max(F.size("vector"))).first()[0] or 0), longest or 0.0
    vector_blocks = written(_blocks(vectors, width, VECTOR_BLOCK), "vector-blocks")
    query_blocks = written(_blocks(queries, width, QUERY_BLOCK).select(F.xxhash64("ids").alias("block"), F.col("ids").alias("q_ids"), F.col("matrix").alias("q_matrix")), "query-blocks")

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, q = _matrix(row, "q_")
                span = np.ceil(np.sqrt((q * q).sum(axis=1)) * reach).astype(np.int64) + 1
                bar = -(-(2 * span + 1) // BARS)
                n = len(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"]] * n, pa.int64()), *map(pa.array, (np.arange(n), -span, bar * BARS, bar, np.zeros(n, np.int64)))],
                    ["block", "place", "low", "span", "bar", "above"],
                )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                low, span, bar, above = (np.array([s[c] for s in row["state"]])[:, None] for c in ("low", "span", "bar", "above"))
                _, _, scores = _scores(row)
                within = (scores >= low) & (scores < low + span)
                cell = (np.floor((scores - low) / bar) + np.arange(len(low))[:, None] * BARS)[within].astype(np.int64)
                bars = np.bincount(cell, minlength=len(low) * BARS).reshape(-1, BARS)
                higher = bars[:, ::-1].cumsum(axis=1)[:, ::-1] - bars
                query, which = np.nonzero((bars > 0) & (higher < k - above))  # the k-th best is never below these
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"]] * len(query), pa.int64()), *map(pa.array, (query, which, bars[query, which]))], ["block", "place", "at", "n"]
                )

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                low = np.array([s["low"] for s in row["state"]])
                queries, ids, scores = _scores(row)
                order = np.argsort(ids, kind="stable")
                scores = scores[:, order]
                equal = scores == low[:, None]
                query, which = np.nonzero((scores > low[:, None]) | equal & (equal.cumsum(axis=1) <= k))
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, (queries[query], ids[order][which], scores[query, which].astype(np.int64)))], ["query_id", "vec_id", "score"]
                )

    def against_all(state: DataFrame) -> DataFrame:
        packed = state.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "low", "span", "bar", "above"))).alias("state"))
        return query_blocks.join(packed, "block").crossJoin(vector_blocks)  # blocks of the query set with blocks of all rows

    state = written(query_blocks.mapInArrow(start, "block long, place long, low long, span long, bar long, above long"), "score-range")
    running = Window.partitionBy("block", "place").orderBy(F.desc("at"))
    widest = state.agg(F.max("bar")).first()[0] or 1
    while True:
        counts = against_all(state).mapInArrow(count, "block long, place long, at long, n long").groupBy("block", "place", "at").agg(F.sum("n").alias("n"))
        found = counts.withColumn("reached", F.sum("n").over(running)).join(state, ["block", "place"])
        need = F.col("reached") + F.col("above")
        found = found.filter((need >= k) & (need - F.col("n") < k)).select(
            "block", "place", (F.col("low") + F.col("at") * F.col("bar")).alias("new_low"), (need - F.col("n")).alias("new_above")
        )
        state = written(
            state.join(found, ["block", "place"], "left").select(
                "block",
                "place",
                F.coalesce("new_low", "low").alias("low"),  # fewer than k scores: all of them count
                F.col("bar").alias("span"),
                F.ceil(F.col("bar") / BARS).alias("bar"),
                F.coalesce("new_above", "above").alias("above"),
            ),
            "score-range",
        )
        if widest == 1:
            break
        widest = -(-widest // BARS)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    hits = against_all(state).mapInArrow(select, "query_id long, vec_id long, score long")
    return hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """`top_k` of the embeddings table: every vector whose id is divisible by 50, against all."""
    table = read_parquet_table(spark, root, "embeddings")
    vectors = whole_number_vectors(table.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")))
    return top_k(vectors, vectors.filter(F.col("id") % 50 == 0))
