"""Toxicity scores from a learnt lexicon that also catches misspelled and inflected terms.

Labelled documents give the lexicon: words, and word beginnings, that hardly occur outside toxic texts. It is
held as a trie. Every word of a text is run through it together with the word's Levenshtein
automaton, so one wrong, missing, extra or swapped letter does not hide a term. The words around a hit
decide how much it counts: a quoted term counts little, a term among others more. A small logistic
model, fitted to the labels, turns this evidence into a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from starling.llm.store import documents
from starling.sources.tables import read_parquet_table

#: At most about this many labelled documents are used to learn from, picked by a hash of their id.
SAMPLE = 20_000
#: How clearly a lexicon entry must separate toxic texts (log-likelihood ratio), and the least share of toxic
#: texts among those with it. An entry needs several toxic texts, so the sample bounds the lexicon's size.
EVIDENCE, PURE = 18.0, 0.75
#: Lengths of word beginnings that can become entries, and of words that may be misspelled.
STEMS, FUZZY_FROM = (4, 5, 6, 7), 5
#: Words on each side that belong to a hit's context; how much quoted and misspelled terms count.
WINDOW, QUOTED, MISSPELLED = 5, 0.2, 0.7
#: Distinct words remembered by a task.
MEMORY = 500_000
#: Score from which a document counts as toxic.
TOXIC = 0.7

WORD = re.compile(r"[^\W\d_]+")
QUOTES = re.compile(r"\"[^\"\n]*\"|“[^”\n]*”|„[^“”\n]*[“”]|«[^»\n]*»|^>.*$", re.MULTILINE)


@dataclass
class Lexicon:
    """A trie of terms; an entry that ends in * stands for every word with that beginning."""

    entries: list[str]
    root: dict = field(default_factory=dict)

    def __post_init__(self):
        for entry in self.entries:
            node = self.root
            for c in entry.rstrip("*"):
                node = node.setdefault(c, {})
            node["*" if entry.endswith("*") else ""] = entry

    def distance(self, word: str) -> int | None:
        """0 if the word is in the lexicon, 1 if one edit away from a term, else None."""
        node = self.root
        for c in word:
            node = node.get(c)
            if node is None:
                break
            if "*" in node:
                return 0
        else:
            if "" in node:
                return 0
        return 1 if len(word) >= FUZZY_FROM and self._near(word) else None

    def _near(self, word: str) -> bool:
        """Runs the word's automaton for one edit over the trie: first the states without an edit, then those after it."""
        node, after = self.root, []
        for i, c in enumerate(word):
            after += [(child, i + 1) for other, child in node.items() if len(other) == 1 and other not in (c, "*")]  # another letter
            after += [(child, i) for other, child in node.items() if len(other) == 1 and other != "*"]  # a missing letter
            after.append((node, i + 1))  # an extra letter
            if i + 1 < len(word) and word[i + 1] in node and c in node[word[i + 1]]:
                after.append((node[word[i + 1]][c], i + 2))  # two letters swapped
            node = node.get(c)
            if node is None:
                break
        else:
            after += [(child, len(word)) for other, child in node.items() if len(other) == 1 and other != "*"]
        for node, i in after:
            while i < len(word) and node is not None:
                node, i = node.get(word[i]), i + 1
            if node is not None and len(node.get("", "")) >= FUZZY_FROM:
                return True
        return False


@dataclass
class ToxicityModel:
    """Lexicon entries and the weights of the logistic model: constant, evidence, evidence per word."""

    entries: list[str]
    weights: tuple[float, float, float]


class _Scorer:
    def __init__(self, entries: list[str]):
        self.lexicon, self.known = Lexicon(entries), {}

    def evidence(self, text: str) -> tuple[float, float]:
        """How much the text's terms count in their contexts, in all and per hundred words."""
        text = text.lower()
        words = WORD.findall(text)
        hits = {}
        for word in set(words):
            found = self.known.get(word, self)
            if found is self:
                if len(self.known) >= MEMORY:
                    self.known.clear()
                found = self.known[word] = self.lexicon.distance(word)
            if found is not None:
                hits[word] = MISSPELLED**found
        if not hits:
            return 0.0, 0.0
        quoted = np.zeros(len(text) + 1, bool)
        for m in QUOTES.finditer(text):
            quoted[m.start() : m.end()] = True
        places = [(i, hits[m[0]] * (QUOTED if quoted[m.start()] else 1.0)) for i, m in enumerate(WORD.finditer(text)) if m[0] in hits]
        at, worth = (np.array(x, float) for x in zip(*places))
        around = np.searchsorted(at, at + WINDOW, "right") - np.searchsorted(at, at - WINDOW) - 1
        total = float((worth * (1 + 0.2 * np.minimum(around, 5))).sum())
        return total, 100 * total / len(words)


def fit(labelled: DataFrame) -> ToxicityModel:
    """Learns from text and toxic (0 or 1) of labelled documents; rows with a null in either are left out.

    Families of near copies count once, by the smallest hash of three words in a row, so that their rare words don't
    pass for toxic terms. Without toxic examples every score is 0.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}+"), F.lit(0))
    rows = labelled.filter(F.col("text").isNotNull() & F.col("toxic").isNotNull()).select(F.col("toxic").cast("int"), "text", words.alias("words"))
    runs = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    rows = rows.withColumn("family", F.coalesce(F.array_min(runs), F.xxhash64("text"))).dropDuplicates(["family", "toxic"])
    rows = rows.select("toxic", "text", F.array_distinct("words").alias("words")).persist()
    total, toxic = rows.select(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < total:
        rows.unpersist()
        return ToxicityModel([], (-10.0, 0.0, 0.0))
    stems = [F.transform(F.filter("words", _longer(n)), _stem(n)) for n in STEMS]
    forms = rows.select("toxic", F.explode(F.array_distinct(F.concat("words", *stems))).alias("form"))
    counts = forms.groupBy("form").agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))
    expected = F.lit(toxic / total)
    clean = F.col("n") - F.col("t")
    ratio = 2 * (F.col("t") * F.log(F.col("t") / F.col("n") / expected) + F.when(clean > 0, clean * F.log(clean / F.col("n") / (1 - expected))).otherwise(0.0))
    best = counts.filter((F.col("t") >= PURE * F.col("n")) & (ratio >= EVIDENCE)).orderBy(ratio.desc(), "form").collect()
    found = {r["form"]: r["t"] for r in best}
    entries = []
    for form, n in found.items():
        stem = form.rstrip("*")
        inside = max([m for other, m in found.items() if other != form and other.startswith(stem) and not other.endswith("*")], default=0)
        if not form.endswith("*") or n >= 1.5 * inside:  # a beginning must find clearly more than one word does
            entries.append(form)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _Scorer(entries)
        for batch in batches:
            found = [own.evidence(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array([f[0] for f in found]), pa.array([f[1] for f in found])], ["toxic", "total", "rate"])

    table = rows.select("toxic", "text").mapInArrow(measure, "toxic int, total double, rate double").toPandas()
    rows.unpersist()
    x = np.column_stack([np.ones(len(table)), np.log1p(table[["total", "rate"]].to_numpy())])
    y, w = table["toxic"].to_numpy(float), np.zeros(3)
    for _ in range(30):  # Newton steps with a small penalty
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        penalty = np.array([1e-3, 1e-2, 1e-2])
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (p - y) + penalty * w)
    return ToxicityModel(entries, tuple(w.tolist()))


def _longer(n: int):
    return lambda w: F.length(w) > n


def _stem(n: int):
    return lambda w: F.concat(F.left(w, F.lit(n)), F.lit("*"))


def score(docs: DataFrame, model: ToxicityModel, into: str = "score") -> DataFrame:
    """The rows with a column from 0 to 1, higher where toxic is likelier; a null text counts as empty.

    A column that already has the name `into` is replaced.
    """
    docs = docs.drop(into)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, w = _Scorer(model.entries), np.array(model.weights)
        for batch in batches:
            found = np.array([own.evidence(t or "") for t in batch.column("text").to_pylist()]).reshape(-1, 2)
            logit = w[0] + np.log1p(found) @ w[1:]
            scores = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, into])

    return docs.mapInArrow(rate, StructType([*docs.schema.fields, StructField(into, DoubleType())]))


def labelled_sample(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """text and toxic of about `sample` of the labelled documents, or of all if there are fewer."""
    labels = labels.filter(F.col("toxic").isNotNull()).select("doc_id", "toxic")
    share = min(1.0, sample / max(1, labels.count()))
    picked = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + (share == 1.0))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")  # at most about `sample` ids


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for judging the scores rather than for learning: a third, by id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Scores the whole documents table with a model learnt from the labels that are not held out."""
    docs, labels = documents(spark, root), read_parquet_table(spark, root, "labels")
    model = fit(labelled_sample(docs, labels.filter(~held_out(F.col("doc_id")))))
    scored = score(docs.select(F.col("doc_id").cast("long"), "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
