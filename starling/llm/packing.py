"""Packing documents into training sequences of one length, as a cutting-stock problem.

Documents longer than a sequence are cut into full sequences and a rest. Only the histogram of piece
lengths reaches the driver: there, column generation solves the linear program "cover all pieces with
the fewest sequences" over patterns (how many pieces of each length share a sequence), with a knapsack
pricing new patterns. Rounded patterns are then filled with pieces by their rank among pieces of the
same length, which every task can work out alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.llm.archive import END_ID, with_end
from starling.llm.store import documents, written
from starling.llm.tokens import encoder, tokenizer_file

#: Tokens in a sequence.
CAPACITY = 4096
#: Piece lengths are planned in steps of this many tokens, so a piece leaves less than that unused.
UNIT = 16
#: Column generation ends once the plan is proven to be within this share of the best.
GAP = 3e-3

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, size int, part int, place long"


def cut_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pieces of at most `capacity` ids, covering every id of each document and the end id after it.

    A null text counts as empty and gives a piece of the end id alone. `size` is the length in planning
    steps, `place` the piece's number among those of its size from the same task, `part`.
    """
    path = tokenizer_file(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity // UNIT + 2, np.int64)
        for batch in batches:
            ids, starts = with_end(*encoder(path).encode(batch.column("text").to_pylist()), end_id)
            tokens = np.diff(starts)
            pieces = -(-tokens // capacity)
            doc = np.repeat(np.arange(len(tokens)), pieces)
            begin = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
            length = np.minimum(tokens[doc] - begin, capacity)
            size = -(-length // UNIT)
            order = np.argsort(size, kind="stable")
            counts = np.bincount(size, minlength=len(seen))
            place = np.empty(len(size), np.int64)
            place[order] = np.arange(len(size)) - np.repeat(np.cumsum(counts) - counts, counts) + seen[size[order]]
            seen += counts
            data = memoryview(ids.astype("<u4")).cast("B")
            first = (starts[doc] + begin).tolist()
            sums = [zlib.crc32(data[4 * a : 4 * (a + n)]) for a, n in zip(first, length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(doc)),
                    *map(pa.array, (begin, length, np.array(sums, np.int64), tokens[doc], size.astype(np.int32), np.full(len(doc), part, np.int32), place)),
                ],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "size", "part", "place"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def _price(worth: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern for pieces of size 1, 2, ... of the given worth: its value and its counts."""
    best, choice = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    for space in range(1, room + 1):
        with_piece = worth[:space] + best[space - 1 :: -1]
        k = int(with_piece.argmax())
        best[space], choice[space] = max((with_piece[k], k + 1), (best[space - 1], 0))
    pattern, space = np.zeros(room, np.int64), room
    while space > 0:
        if choice[space]:
            pattern[choice[space] - 1] += 1
        space -= choice[space] or 1
    return float(best[room]), pattern


def _inverse(matrix: np.ndarray) -> np.ndarray:
    """The inverse of a regular matrix by elimination, one array operation per column.

    It does without the threads of a linear algebra library, which can wait for each other for ever in
    a process that also talks to Spark.
    """
    n = len(matrix)
    both = np.hstack([matrix, np.eye(n)])
    for k in range(n):
        pivot = k + int(np.abs(both[k:, k]).argmax())
        both[[k, pivot]] = both[[pivot, k]]
        both[k] /= both[k, k]
        factor = both[:, k].copy()
        factor[k] = 0
        both -= factor[:, None] * both[k]
    return both[:, n:]


def fractional_plan(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows) and how often to use each, as a fraction, to cover demand[i] pieces of size i + 1.

    The room of a sequence is the largest size. Patterns cover the demand exactly.
    """
    room = len(demand)
    used = np.flatnonzero(demand)
    sizes = used + 1
    basis = np.diag((room // sizes).astype(float))  # a column per pattern, a row per size in demand
    inverse = np.diag(1 / np.diag(basis))
    amount = np.einsum("ij,j->i", inverse, demand[used])
    # einsum and _inverse use no threads.
    for step in range(1, 50 * len(used) + 1):
        worth = np.full(room, -1.0)
        worth[used] = inverse.sum(axis=0)
        value, pattern = _price(worth, room)
        if value <= 1 + GAP:
            break
        column = pattern[used].astype(float)
        move = np.einsum("ij,j->i", inverse, column)
        limits = np.full(len(used), np.inf)
        np.divide(amount, move, out=limits, where=move > 1e-9)
        out = int(limits.argmin())
        basis[:, out] = column
        if step % 256:
            row = inverse[out] / move[out]
            inverse -= np.outer(move, row)
            inverse[out] = row
        else:
            inverse = _inverse(basis)
        amount = np.maximum(np.einsum("ij,j->i", inverse, demand[used]), 0)
    patterns = np.zeros((len(used), room), np.int64)
    patterns[:, used] = np.rint(basis.T)
    return patterns, amount


def whole_plan(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and whole numbers of uses that cover the demand exactly.

    Uses are rounded down; what is then left, a few pieces for each pattern, is put into further
    sequences largest first.
    """
    patterns, amount = fractional_plan(demand)
    uses = np.floor(amount + 1e-6).astype(np.int64)
    left = demand - uses @ patterns
    while (left < 0).any():  # an amount a hair under a whole number was rounded up
        uses[np.flatnonzero((patterns[:, left < 0].sum(axis=1) > 0) & (uses > 0))[0]] -= 1
        left = demand - uses @ patterns
    more = []
    while left.any():
        space, pattern = len(demand), np.zeros(len(demand), np.int64)
        while len(fits := np.flatnonzero(left[:space])):
            k = int(fits[-1])
            n = min(int(left[k]), space // (k + 1))
            pattern[k] += n
            left[k] -= n
            space -= n * (k + 1)
        more.append(pattern)
    keep = uses > 0
    return np.array([*patterns[keep], *more]).reshape(-1, len(demand)), np.concatenate([uses[keep], np.ones(len(more), np.int64)])


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds to each piece its sequence_id and its offset there; offsets in a sequence have no gaps."""
    counts = pieces.groupBy("size", "part").agg(F.count("*").alias("n"))
    demand = np.zeros(-(-capacity // UNIT), np.int64)
    for row in counts.groupBy("size").agg(F.sum("n").alias("n")).collect():  # one row for each planned length
        demand[row["size"] - 1] = row["n"]
    patterns, uses = whole_plan(demand)
    first_sequence = np.cumsum(uses) - uses
    first_slot = np.cumsum(patterns, axis=1) - patterns
    which, size = np.nonzero(patterns)
    order = np.lexsort([which, size])
    which, size = which[order], size[order]
    many = patterns[which, size]
    taken = many * uses[which]
    begin = np.cumsum(taken) - taken  # pieces of all sizes in one count
    size_begin = np.cumsum(demand) - demand

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("size").to_numpy() - 1
            rank = size_begin[own] + batch.column("place").to_numpy() + batch.column("before").to_numpy()
            k = np.searchsorted(begin, rank, side="right") - 1
            copy, nth = np.divmod(rank - begin[k], many[k])
            kept = [batch.column(c) for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")]
            slots = [pa.array(first_sequence[which[k]] + copy), pa.array(first_slot[which[k], own] + nth)]
            yield pa.RecordBatch.from_arrays([*kept, *slots], ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "slot"])

    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("size", "part", F.coalesce(F.sum("n").over(earlier.partitionBy("size").orderBy("part")), F.lit(0)).alias("before"))
    placed = pieces.join(before, ["size", "part"]).mapInArrow(
        place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, slot long"
    )
    offset = F.coalesce(F.sum("length").over(earlier.partitionBy("sequence_id").orderBy("slot")), F.lit(0))
    return placed.withColumn("offset", offset).drop("slot")


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    Repeated rows are packed as often as they occur; an empty table gives no sequences.
    """
    return pack_pieces(written(cut_documents(docs, tokenizer), "pieces"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """`pack_documents` of the whole documents table."""
    return pack_documents(documents(spark, root))
