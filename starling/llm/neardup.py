"""Near-duplicate documents by weighted DartMinHash signatures and banded joining.

A document is a multiset of runs of five words. Each element of weight one owns a strip on which darts
land at hashed times; a dart also names one of the signature's coordinates. The earliest dart of each
coordinate makes the signature. Two documents share a coordinate with a probability equal to their
weighted Jaccard similarity. Long documents need only their earliest darts, so a signature costs little
more than reading the text.

Documents that agree on a band of coordinates meet in a bucket. They are first compared with the bucket's
leader, so that large groups of copies give rows in proportion to their members. Where a bucket still
holds more than one class, all its pairs from different classes are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.store import documents, written
from starling.llm.words import mixed, word_hashes

#: Words in a row that make an element, and the least similarity of near duplicates.
RUN, SIMILAR = 5, 0.8
#: Bands of a signature and coordinates in each.
BANDS, ROWS = 32, 6
SIZE = BANDS * ROWS
#: A bucket of n texts is cut into sqrt(n) / CUT parts, and each two parts are compared in one place.
CUT = 8
#: Characters whose texts are signed at once.
CHUNK_CHARS = 1_000_000

_STEP = np.uint64(0xA0761D6478BD642F)
_BYTES, _TOP = np.uint64(0x0101010101010101), np.uint64(56)


def elements(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The weighted elements of texts: a hash for each run of words and repetition of it, and its text's number.

    A text of fewer words is one run; one without words has none.
    """
    words, doc = word_hashes(texts)
    n = np.bincount(doc, minlength=len(texts))
    begin = np.cumsum(n) - n
    padded = np.concatenate([words, np.zeros(RUN, np.uint64)])
    place = np.arange(len(words)) - begin[doc]
    runs = np.zeros(len(words), np.uint64)
    for k in range(RUN):
        inside = place + k < n[doc]
        runs = runs * _STEP + np.where(inside, padded[k : k + len(words)], np.uint64(0))
    kept = (place + RUN <= n[doc]) | (place == 0)
    runs, doc = mixed(runs[kept]), doc[kept]
    own = runs + mixed(doc.astype(np.uint64) + np.uint64(1))
    order = np.argsort(own)
    new = np.ones(len(own), bool)
    new[1:] = own[order][1:] != own[order][:-1]
    first = np.flatnonzero(new)
    repeat = np.empty(len(own), np.uint64)
    repeat[order] = np.arange(len(own)) - np.repeat(first, np.diff(first, append=len(own)))
    return mixed(runs + repeat * _STEP), doc


def signatures(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A row of SIZE 16-bit coordinates for each text, and whether it has any words."""
    element, doc = elements(texts)
    weight = np.bincount(doc, minlength=len(texts))
    best = np.full(len(texts) * SIZE, np.inf)
    signed = np.zeros(len(texts) * SIZE, np.uint16)
    until = SIZE * (np.log(SIZE) + 3) / np.maximum(weight, 1)
    open_texts = weight > 0
    while open_texts.any():
        live = np.flatnonzero(open_texts[doc])
        state, owner, time = element[live], doc[live], np.zeros(len(live))
        while len(state):
            state = mixed(state + _STEP)
            time = time - np.log(((state >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52)
            early = time <= until[owner]
            state, owner, time = state[early], owner[early], time[early]
            dart = mixed(state ^ _STEP)
            cell = owner * SIZE + ((dart >> np.uint64(32)) % np.uint64(SIZE)).astype(np.int64)
            np.minimum.at(best, cell, time)
            won = time == best[cell]
            signed[cell[won]] = dart[won].astype(np.uint16)
        open_texts &= np.isinf(best.reshape(-1, SIZE)).any(axis=1)  # some coordinate without a dart: look further
        until *= 2
    return signed.reshape(-1, SIZE), weight > 0


def sign(docs: DataFrame) -> DataFrame:
    """doc_id, a 128-bit hash of the text, its signature and a hash for each band (null without words)."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            ends = np.cumsum([len(t) for t in texts])
            cuts = [0, *np.flatnonzero(np.diff(ends // CHUNK_CHARS)) + 1, len(texts)]
            for a, b in zip(cuts, cuts[1:]):
                signed, any_words = signatures(texts[a:b])
                bands = np.repeat(mixed(np.arange(1, BANDS + 1, dtype=np.uint64))[None], len(signed), axis=0)
                for k in range(ROWS):
                    bands = mixed(bands + signed.reshape(-1, BANDS, ROWS)[:, :, k])
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        part.column("copy"),
                        pa.array([row.tobytes() if any_words[i] else None for i, row in enumerate(signed)], pa.binary()),
                        pa.array([row if any_words[i] else None for i, row in enumerate(bands.view(np.int64))], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "copy", "signature", "bands"],
                )

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    keyed = docs.select(F.col("doc_id").cast("long"), text).withColumn("copy", F.concat_ws(":", F.xxhash64("text"), F.xxhash64("text", F.lit("copy"))))
    return keyed.mapInArrow(make, "doc_id long, copy string, signature binary, bands array<long>")


def _similar(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """The pairs (a, b) whose signatures agree in at least SIMILAR of the coordinates."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, SIZE) for c in ("one", "other"))
            yield batch.select(["a", "b"]).filter(pa.array((one == other).mean(axis=1) >= SIMILAR))

    one = signed.select(F.col("id").alias("a"), F.col("signature").alias("one"))
    other = signed.select(F.col("id").alias("b"), F.col("signature").alias("other"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInArrow(compare, "a long, b long")


def _shared(keyed: DataFrame) -> DataFrame:
    """The rows (id, bucket) whose bucket holds more than one text, with its size n."""
    sizes = keyed.groupBy("bucket").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    return written(keyed.join(sizes, "bucket"), "buckets")


def _meet(members: DataFrame, leaders: DataFrame, signed: DataFrame) -> DataFrame:
    """Links between members and the leader of each bucket they are in."""
    pairs = members.join(leaders, "bucket").select(F.col("id").alias("a"), "b").filter("a != b").distinct()
    return written(_similar(pairs, signed), "links")


def _joining(cell: pa.Table) -> pa.Table:
    """Links that join the classes of a cell's texts, at most one less than it has texts.

    Texts of different parts are compared, or all texts if there is only one part. Pairs that are in one
    class by then are left out.
    """
    signed = np.frombuffer(b"".join(cell.column("signature").to_pylist()), np.uint16).reshape(-1, SIZE)
    ids, part, label = (cell.column(c).to_numpy().copy() for c in ("id", "part", "label"))
    if (part == part[0]).all():
        part = np.arange(len(part))
    a, b = [], []
    for i in range(len(ids)):
        others = np.flatnonzero((part > part[i]) & (label != label[i]))
        # Eight byte-wise counts in one number; the product's top byte is their sum, at most SIZE.
        agreed = ((signed[others] == signed[i]).view(np.uint64).sum(axis=1, dtype=np.uint64) * _BYTES) >> _TOP
        alike = others[agreed >= SIMILAR * SIZE]
        if len(alike):
            classes, first = np.unique(label[alike], return_index=True)
            a += [ids[i]] * len(first)
            b += ids[alike[first]].tolist()
            label[np.isin(label, classes)] = label[i]
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def links(signed: DataFrame) -> DataFrame:
    """Links (a, b) between near duplicates among texts with id, signature and bands; ids are unique.

    First, every member of a band's bucket is compared with the member that has the most company in all its
    buckets: in a group of edited copies, that is the text closest to all others. Buckets whose members are
    then in different classes are searched in full, so each two texts that share a bucket are either
    compared or in one class. Large buckets are cut into parts, and each pair of parts is a task of its own.
    """
    shared = _shared(signed.select("id", F.explode("bands").alias("bucket")))
    compared = written(signed.join(shared.select("id").distinct(), "id", "left_semi").select("id", "signature"), "compared")
    company = shared.groupBy("id").agg(F.sum("n").alias("company"))
    found = _meet(shared, shared.join(company, "id").groupBy("bucket").agg(F.max(F.struct("company", "id"))["id"].alias("b")), compared)
    larger = shared.filter("n > 2")  # two texts have been compared
    members = larger.join(components(found), "id", "left").select("id", "bucket", "n", F.coalesce("component", "id").alias("label"))
    mixed_buckets = members.groupBy("bucket").agg(F.min("label").alias("least"), F.max("label").alias("most")).filter("least < most")
    parts = F.ceil(F.sqrt("n") / CUT)
    cut = members.join(mixed_buckets, "bucket").withColumn("part", F.pmod(F.xxhash64("id"), parts))
    cells = cut.select("id", "label", "part", "bucket", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other"))
    cells = cells.select("id", "label", "part", F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("cell"))
    rest = cells.join(compared, "id").groupBy("cell").applyInArrow(_joining, "a long, b long")
    return found.union(written(rest, "links"))


def components(edges: DataFrame) -> DataFrame:
    """id and component (its smallest id) of every node of the links (a, b).

    Alternates between hanging each node's larger neighbours, and its smaller ones, on its smallest
    neighbour. Chains shrink to stars in few rounds, and no node's neighbours are gathered in one place.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = written(small.select("e.a", "e.b").filter("a != b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        state = now


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """doc_id and class_id of every document; near duplicates and exact copies share a class.

    The class id is the smallest doc_id in the class. A null text counts as empty; texts without
    words are only alike if they are equal. Repeated rows stay repeated.
    """
    signed = written(sign(docs), "signatures")
    copies = written(signed.groupBy("copy").agg(F.min("doc_id").alias("id")), "copies")
    one = signed.withColumnRenamed("doc_id", "id").join(copies, ["copy", "id"], "left_semi").filter(F.col("signature").isNotNull()).dropDuplicates(["id"])
    classes = components(links(written(one.select("id", "signature", "bands"), "texts")))
    ids = copies.join(classes, "id", "left").select("copy", F.coalesce("component", "id").alias("class_id"))
    return signed.select("doc_id", "copy").join(ids, "copy").select("doc_id", "class_id")


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """`near_duplicate_classes` of the whole documents table."""
    return near_duplicate_classes(documents(spark, root))
