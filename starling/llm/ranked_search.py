"""The best documents for many queries at once, with work that queries share done once.

Queries are sets of terms, and a document's score is the sum of what its terms are worth. Queries
that overlap share sums: the pair of terms that most queries hold together becomes a sum of its own,
which takes the pair's place in these queries, and so on until no two queries share a pair. What
results is a graph of sums in which each is worked out once for a block of documents.

Documents are read once. They leave behind how often each query term occurs in them, which serves
for the document frequencies and then for the scores.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.llm.store import documents, written
from starling.llm.terms import blocks, terms_of
from starling.sources.tables import read_parquet_table

#: Documents that a query gets.
BEST = 50
#: Queries planned together; each block of queries reads the documents once.
QUERIES = 2_000
#: Characters whose terms are found at once, and documents scored at once.
CHUNK_CHARS, CHUNK_DOCUMENTS = 4_000_000, 1024
#: Parts in which the best documents of a query are chosen before the final choice.
PARTS = 64

POSTINGS = "doc_id long, n long, terms array<int>, counts array<long>"


def shared_sums(queries: list[set[int]], size: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Pairs to add up, in order, and for each query the entries whose sum is its score.

    Entries below `size` are terms, `size + i` is the sum of the i-th pair. A pair is only formed
    where two queries or more hold both of its entries.
    """
    holders: dict[int, set[int]] = defaultdict(set)
    for q, terms in enumerate(queries):
        for t in terms:
            holders[t].add(q)
    pairs = Counter(pair for terms in queries for pair in combinations(sorted(terms), 2))
    waiting = [(-n, *pair) for pair, n in pairs.items() if n > 1]
    heapq.heapify(waiting)
    sums: list[tuple[int, int]] = []
    held = [set(terms) for terms in queries]
    while waiting:
        n, a, b = heapq.heappop(waiting)
        both = holders[a] & holders[b]
        if len(both) < 2:
            continue
        if len(both) < -n:  # other sums took some of the queries since
            heapq.heappush(waiting, (-len(both), a, b))
            continue
        new = size + len(sums)
        sums.append((a, b))
        holders[a] -= both
        holders[b] -= both
        holders[new] = both
        beside: Counter[int] = Counter()
        for q in both:
            held[q] -= {a, b}
            beside.update(held[q])
            held[q].add(new)
        for other, n in beside.items():
            if n > 1:
                heapq.heappush(waiting, (-n, other, new))
    return sums, [sorted(h) for h in held]


def count_query_terms(docs: DataFrame, keys: np.ndarray) -> DataFrame:
    """Per document, its number of terms and how often each of the terms with the given sorted hashes occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in blocks(texts, CHUNK_CHARS):
                found = terms_of(texts[a:b], digits=True)
                slot = np.minimum(np.searchsorted(keys, found.keys), len(keys) - 1)
                asked = keys[slot] == found.keys
                entry, times = np.unique(found.text[asked] * len(keys) + slot[asked], return_counts=True)
                starts = np.searchsorted(entry, np.arange(b - a + 1) * len(keys)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[a:b],
                        pa.array(np.bincount(found.text, minlength=b - a)),
                        pa.ListArray.from_arrays(starts, pa.array((entry % len(keys)).astype(np.int32))),
                        pa.ListArray.from_arrays(starts, pa.array(times)),
                    ],
                    ["doc_id", "n", "terms", "counts"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, POSTINGS)


def _better(kept: tuple[np.ndarray, np.ndarray], scores: np.ndarray, ids: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
    """The best of the kept and the new scores with their documents; equal scores by document."""
    scores, ids = np.concatenate([kept[0], scores]), np.concatenate([kept[1], ids])
    order = np.lexsort([ids, -scores])[:best]
    return scores[order], ids[order]


def _score(postings: DataFrame, queries: list[tuple[int | None, set[int]]], size: int, best: int) -> DataFrame:
    """The best documents of each query within each task, as item_id, doc_id and score."""
    total = postings.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()
    if not total["documents"]:
        return postings.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    frequency = np.zeros(size, np.int64)
    for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per query term
        frequency[row["term"]] = row["count"]
    documents, terms = total["documents"], total["terms"]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * f + 1))) for f in frequency.tolist()], np.int64)
    sums, parts = shared_sums([terms for _, terms in queries], size)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        worth = np.zeros((size + len(sums), CHUNK_DOCUMENTS), np.int64)
        for batch in batches:
            for at in range(0, len(batch), CHUNK_DOCUMENTS):
                part = batch.slice(at, CHUNK_DOCUMENTS)
                ids, n = part.column("doc_id").to_numpy(zero_copy_only=False), part.column("n").to_numpy()
                norm = 50 + 50 * n * documents // terms
                term, times = part.column("terms").flatten().to_numpy(), part.column("counts").flatten().to_numpy()
                column = np.repeat(np.arange(len(part)), part.column("terms").value_lengths().to_numpy())
                worth[:size] = 0
                worth[term, column] = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * norm[column]))
                for i, (a, b) in enumerate(sums, size):
                    np.add(worth[a], worth[b], out=worth[i])
                for q, entries in enumerate(parts):
                    scores = worth[entries, : len(part)].sum(axis=0)
                    least = top[q][0][-1] if len(top[q][0]) == best else 1
                    if len(good := np.flatnonzero(scores >= least)):
                        top[q] = _better(top[q], scores[good], ids[good], best)
        for (item, _), (scores, ids) in zip(queries, top):
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    return postings.mapInArrow(score, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The highest-scoring documents of each item: item_id, rank, doc_id and score above 0.

    Rows of one item_id count as one item with the terms of all; an item without terms, or with none
    that a document holds, has no row. Equal scores rank by ascending doc_id, and a repeated document
    ranks as often as it occurs. A null text has no terms.
    """
    texts = items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.collect_set(F.col("text").cast("string")).alias("texts"))
    found = []
    for block in batched(texts.orderBy("item_id").toLocalIterator(), QUERIES):
        terms = [set(terms_of(row["texts"], digits=True).keys.tolist()) for row in block]
        keys = np.array(sorted(set().union(*terms)), np.uint64)
        if not len(keys):
            continue
        number = {key: i for i, key in enumerate(keys.tolist())}
        queries = [(row["item_id"], {number[key] for key in own}) for row, own in zip(block, terms)]
        postings = written(count_query_terms(docs, keys), "query-terms")
        found.append(written(_score(postings, queries, len(keys), best), "scores"))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    scored = found[0]
    for more in found[1:]:
        scored = scored.unionAll(more)
    order = [F.desc("score"), F.asc("doc_id")]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    near = scored.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("item_id", "part").orderBy(*order)))
    ranked = near.filter(F.col("rank") <= best).withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return ranked.filter(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """`search` of the whole documents table for every benchmark item."""
    return search(documents(spark, root), read_parquet_table(spark, root, "benchmark"))


#: The same result as one SQL statement over the two tables.
BENCHMARK_MATCHES_SQL = r"""
WITH doc_terms AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents
),
item_terms AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                     '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark
),
sizes AS (SELECT doc_id, count(*) AS n FROM doc_terms GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM sizes),
postings AS (SELECT doc_id, term, count(*) AS tf FROM doc_terms GROUP BY doc_id, term),
weights AS (
  SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
  FROM postings, totals GROUP BY term
),
scores AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // terms))))::BIGINT AS score
  FROM item_terms JOIN weights USING (term) JOIN postings USING (term) JOIN sizes USING (doc_id), totals
  GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 50"""
