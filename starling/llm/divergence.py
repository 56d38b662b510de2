"""How the wording of each source differs from the other sources of its language.

Identical texts are collapsed first: each different text of a language is split into terms once and
counts as often as its sources hold it. What follows works on counts per term. Two sources agree on
the terms that neither of them has, so a pair of sources is compared by the terms that they have in
common, corrected by what each source's terms are worth against a source without them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.llm.store import documents, written
from starling.llm.terms import blocks, terms_of

#: Documents of a language that a term has to occur in to be kept.
LEAST_DOCUMENTS = 3
#: Terms reported for each source.
TERMS = 200
#: What shares of a source's terms add up to, in whole numbers.
WHOLE = 1_000_000_000
#: Characters whose terms are found at once.
CHUNK_CHARS = 8_000_000

COUNTED = "lang string, source string, term string, occurrences long, documents long"


def different_texts(docs: DataFrame) -> DataFrame:
    """Each different text of a language with its sources and how often each holds it: lang, text, sources."""
    marked = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    copies = marked.groupBy("lang", "digest", "source").agg(F.count("*").alias("copies"))
    sources = copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "copies")).alias("sources"))
    texts = marked.groupBy("lang", "digest").agg(F.max("text").alias("text"))
    return texts.join(sources, ["lang", "digest"]).select("lang", "text", "sources")


def count_terms(texts: DataFrame) -> DataFrame:
    """Occurrences of each term, and documents that hold it, by language and source."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in blocks(texts, CHUNK_CHARS):
                part = batch.slice(a, b - a)
                found = terms_of(texts[a:b], digits=False)
                _, first, term = np.unique(found.keys, return_index=True, return_inverse=True)
                pair, times = np.unique(found.text * (len(first) + 1) + term, return_counts=True)
                text, term = np.divmod(pair, len(first) + 1)
                # A line for each text and source, and the texts' terms repeated for each of their lines.
                held = part.column("sources").flatten()
                lines = part.column("sources").value_lengths().to_numpy()
                groups = pa.table({"lang": part.column("lang").take(pa.array(np.repeat(np.arange(b - a), lines))), "source": held.field("source")})
                names = groups.group_by(["lang", "source"]).aggregate([])
                number = {name: i for i, name in enumerate(zip(names["lang"].to_pylist(), names["source"].to_pylist()))}
                group = np.array([number[name] for name in zip(groups["lang"].to_pylist(), groups["source"].to_pylist())], np.int64)
                many = lines[text]
                at = np.repeat(np.arange(len(text)), many)
                line = np.repeat((np.cumsum(lines) - lines)[text] - (np.cumsum(many) - many), many) + np.arange(len(at))
                copies = held.field("copies").to_numpy()[line]
                keys, where = np.unique(group[line] * (len(first) + 1) + term[at], return_inverse=True)
                occurrences, documents = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
                np.add.at(occurrences, where, copies * times[at])
                np.add.at(documents, where, copies)
                group, term = np.divmod(keys, len(first) + 1)
                group = pa.array(group)
                yield pa.RecordBatch.from_arrays(
                    [
                        names["lang"].combine_chunks().take(group),
                        names["source"].combine_chunks().take(group),
                        pa.array(found.strings(first), pa.string()).take(pa.array(term)),
                        pa.array(occurrences),
                        pa.array(documents),
                    ],
                    ["lang", "source", "term", "occurrences", "documents"],
                )

    counted = texts.mapInArrow(count, COUNTED)
    return counted.groupBy("lang", "source", "term").agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents"))


def _share(occurrences: Column, all_occurrences: Column, terms: Column) -> Column:
    """1 + floor(WHOLE * (occurrences + 1) / (all occurrences + terms)), exact for any counts."""
    above = F.lit(WHOLE).cast("decimal(10,0)") * (occurrences + 1).cast("decimal(20,0)")
    return F.call_function("div", above, (all_occurrences + terms).cast("decimal(20,0)")) + 1


def _distance(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / q)."""
    return F.call_function("div", (p - q) * (p - q), q)


def audit(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, terms: int = TERMS) -> DataFrame:
    """Per language and source, all other sources and the most telling terms by how much they diverge.

    Returns lang, source, part ('pair' or 'term'), item, value and rank. Null texts, languages and
    sources count as empty ones. Only terms in at least `least_documents` documents of a language are
    kept; a language without any gives pairs of value 0 and no terms. A source's terms are those more
    frequent there than in the language as a whole. Equal values rank by item.
    """
    counted = written(count_terms(different_texts(docs)), "term-counts")
    total = counted.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("in_lang"))
    kept = written(counted.drop("documents").join(total.filter(F.col("documents") >= least_documents).drop("documents"), ["lang", "term"]), "kept-terms")

    # One row for each source of a language, also for sources without terms.
    sums = kept.groupBy("lang", "source").agg(F.sum("occurrences").alias("n"), F.count("*").alias("own_terms"))
    langs = kept.select("lang", "term", "in_lang").distinct().groupBy("lang").agg(F.count("*").alias("v"), F.sum("in_lang").alias("n_lang"))
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    groups = named.join(sums, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["n", "own_terms", "v", "n_lang"])
    absent = F.when(F.col("v") > 0, _share(F.lit(0), F.col("n"), F.col("v")))
    groups = written(groups.withColumn("absent", absent), "sources")

    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "absent",
        _share(F.col("occurrences"), F.col("n"), F.col("v")).alias("p"), _share(F.col("in_lang"), F.col("n_lang"), F.col("v")).alias("q"),
    )
    telling = shares.filter(F.col("p") > F.col("q")).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance(F.col("p"), F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
    telling = telling.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= terms)
    return telling.unionByName(_pairs(groups, shares).withColumn("rank", F.row_number().over(order)))


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """The divergence of every source from every other of its language, over all kept terms."""
    other = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("other_absent"), F.col("own_terms").alias("other_terms"))
    pairs = groups.select("lang", "source", "absent", "own_terms", "v").join(other, "lang").filter(F.col("source") != F.col("item"))

    # What a source's terms are worth against another source without them: equal shares count together.
    steps = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("times"))
    own = steps.join(other, "lang").filter(F.col("source") != F.col("item"))
    ahead = own.groupBy("lang", "source", "item").agg(F.sum(F.col("times") * _distance(F.col("p"), F.col("other_absent"))).alias("ahead"))
    missed = own.groupBy("lang", F.col("item").alias("source"), F.col("source").alias("item")).agg(
        F.sum(F.col("times") * _distance(F.col("other_absent"), F.col("p"))).alias("missed")
    )

    # Terms that both have.
    left = shares.select("lang", "term", "source", "p", "absent")
    right = left.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"), F.col("absent").alias("other_absent"))
    both = left.join(right, ["lang", "term"]).filter(F.col("source") != F.col("item"))
    p, q = F.col("p"), F.col("q")
    excess = _distance(p, q) - _distance(p, F.col("other_absent")) - _distance(F.col("absent"), q)
    common = both.groupBy("lang", "source", "item").agg(F.sum(excess).alias("excess"), F.count("*").alias("common"))

    joined = pairs.join(ahead, ["lang", "source", "item"], "left").join(missed, ["lang", "source", "item"], "left").join(common, ["lang", "source", "item"], "left")
    joined = joined.fillna(0, ["ahead", "missed", "excess", "common"])
    neither = F.col("v") - F.col("own_terms") - F.col("other_terms") + F.col("common")
    value = F.col("ahead") + F.col("missed") + F.col("excess") + F.when(neither > 0, neither * _distance(F.col("absent"), F.col("other_absent"))).otherwise(0)
    return joined.select("lang", "source", F.lit("pair").alias("part"), "item", value.alias("value"))


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """`audit` of the whole documents table."""
    return audit(documents(spark, root))


#: The same result as one SQL statement over the documents table.
SOURCE_AUDIT_SQL = r"""
WITH docs AS (
  SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents
),
kept AS (
  SELECT lang, term FROM (SELECT lang, unnest(list_distinct(terms)) AS term FROM docs) GROUP BY lang, term HAVING count(*) >= 3
),
sources AS (SELECT DISTINCT lang, source FROM docs),
occurring AS (
  SELECT lang, source, term, count(*) AS n
  FROM (SELECT lang, source, unnest(terms) AS term FROM docs) SEMI JOIN kept USING (lang, term)
  GROUP BY lang, source, term
),
counts AS (
  SELECT lang, source, term, coalesce(n, 0) AS n FROM sources JOIN kept USING (lang) LEFT JOIN occurring USING (lang, source, term)
),
shares AS (
  SELECT lang, source, term, n,
         1 + (1000000000::HUGEINT * (n + 1)) // (sum(n) OVER (PARTITION BY lang, source) + count(*) OVER (PARTITION BY lang, source)) AS p
  FROM counts
),
whole AS (
  SELECT lang, term, 1 + (1000000000::HUGEINT * (n + 1)) // (sum(n) OVER (PARTITION BY lang) + count(*) OVER (PARTITION BY lang)) AS q
  FROM (SELECT lang, term, sum(n) AS n FROM counts GROUP BY lang, term)
),
parts AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(((x.p - y.p) * (x.p - y.p)) // y.p), 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  GROUP BY a.lang, a.source, b.source
  UNION ALL
  SELECT lang, source, 'term', term, ((p - q) * (p - q)) // q FROM shares JOIN whole USING (lang, term) WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 200"""
