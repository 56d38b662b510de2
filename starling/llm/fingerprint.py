"""Document fingerprints that add up: a homomorphic hash of a text's multiset of paragraphs.

Each paragraph (line) is hashed to a wide vector, and a text's fingerprint is the sum of its
paragraphs' vectors, each lane modulo 2**32. So the order of paragraphs does not matter, and a
paragraph can be added to or taken from a fingerprint without the text. A paragraph's vector counts,
lane by lane, the set bits in the hashes of the whole paragraph and of its pairs of neighbouring words.
The whole-paragraph hash tells different texts apart; the word pairs make the fingerprints of texts
with much wording in common alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.llm.store import documents, written

#: A fingerprint is this many 64-bit numbers of two 32-bit lanes each, then the number of hashes summed.
WORDS = 32
_LANES = 1 | 1 << 32


def paragraph_hashes(text: Column) -> Column:
    """The hashes whose bits a text's fingerprint counts."""
    paragraphs = F.split(text, "\n")
    pairs = F.transform(F.transform(paragraphs, lambda p: F.split(p, " ")), lambda ws: F.transform(ws, lambda w, i: F.xxhash64(w, F.get(ws, i + 1))))
    return F.concat(F.flatten(pairs), F.transform(paragraphs, lambda p: F.xxhash64(p, F.lit("paragraph"))))


def fingerprints(texts: DataFrame, *keys: str) -> DataFrame:
    """One fingerprint (array of numbers) for each combination of the key columns, and the number of its rows.

    `texts` has the keys and text, which is not null. Rows that share all keys must have equal texts.
    """
    lanes = [F.sum(F.shiftrightunsigned("h", k).bitwiseAND(F.lit(_LANES))).alias(f"w{k}") for k in range(WORDS)]
    hashes = texts.select(*keys, F.posexplode(paragraph_hashes(F.col("text"))).alias("i", "h"))
    sums = hashes.groupBy(*keys).agg(*lanes, F.count("*").alias("n"), F.count_if(F.col("i") == 0).alias("copies"))
    return sums.select(*keys, F.array(*[F.expr(f"{c} div copies") for c in [*(f"w{k}" for k in range(WORDS)), "n"]]).alias("fingerprint"), "copies")


def combined(a: Column, b: Column, sign: int = 1) -> Column:
    """The fingerprint of both texts' paragraphs, or with sign -1 of a's paragraphs without b's."""
    return F.zip_with(a, b, lambda x, y: x + sign * y)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal digits."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: the cosine of how far their lanes are off the mean.

    Equal fingerprints have 1; texts without common wording have about 0, give or take 0.1.
    """

    def offsets(x: Column) -> Column:
        n = F.element_at(x, WORDS + 1).cast("double")
        lanes = F.slice(x, 1, WORDS)
        low = F.transform(lanes, lambda v: v.bitwiseAND(F.lit(0xFFFFFFFF)) * 2 - n)
        return F.concat(low, F.transform(lanes, lambda v: F.shiftrightunsigned(v, 32) * 2 - n))

    def total(x: Column) -> Column:
        return F.aggregate(x, F.lit(0.0), lambda s, v: s + v)

    pairs = F.zip_with(offsets(a), offsets(b), lambda x, y: F.struct((x * y).alias("xy"), (x * x).alias("xx"), (y * y).alias("yy")))
    sums = F.aggregate(
        pairs,
        F.struct(F.lit(0.0).alias("xy"), F.lit(0.0).alias("xx"), F.lit(0.0).alias("yy")),
        lambda s, v: F.struct((s.xy + v.xy).alias("xy"), (s.xx + v.xx).alias("xx"), (s.yy + v.yy).alias("yy")),
        lambda s: F.when((s.xx > 0) & (s.yy > 0), F.greatest(F.lit(0.0), F.least(F.lit(1.0), s.xy / F.sqrt(s.xx * s.yy)))).otherwise(0.0),
    )
    return F.when(a == b, 1.0).otherwise(sums)


def with_next(docs: DataFrame) -> DataFrame:
    """doc_id and text with next_id and next_text of the document that follows by doc_id; the first follows the last.

    Documents are sorted in ranges of ids. The first document of a range is also sent to the range
    before, so no task needs more than its own range.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.select(F.min("doc_id"), F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [1.0], 10000)).first()
    firsts = sorted({b for b in [bounds[0], *(bounds[1] or [])] if b is not None})
    known = F.lit(firsts or [0])
    own = F.greatest(F.size(F.filter(known, lambda b: b <= F.col("doc_id"))) - 1, F.lit(0))
    before = F.pmod(own - 1, F.lit(max(1, len(firsts))))
    here, ahead = F.struct(own.alias("range"), F.lit(False).alias("extra")), F.struct(before.alias("range"), F.lit(True).alias("extra"))
    sent = docs.withColumn("to", F.explode(F.when(F.array_contains(known, F.col("doc_id")), F.array(here, ahead)).otherwise(F.array(here))))
    order = Window.partitionBy("to.range").orderBy("to.extra", "doc_id", F.xxhash64("text"))
    follower = F.lead(F.struct("doc_id", "text")).over(order)
    found = sent.withColumn("next", follower).filter(~F.col("to.extra"))
    return found.select("doc_id", "text", F.col("next.doc_id").alias("next_id"), F.coalesce("next.text", F.lit("")).alias("next_text"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents, and how they react to an edit that replaces the last half of the text.

    The half comes from the start of the next document by doc_id. near_edited and near_next tell how
    like a document's fingerprint is to the edited text's and to the next document's. A null text
    counts as empty. A document that occurs more than once is returned as often, and followed by its copy.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next_text", half))
    both = with_next(docs).withColumn("edited", edited).select(
        "doc_id",
        "next_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        F.explode(F.array(F.struct(F.lit(False).alias("changed"), "text"), F.struct(F.lit(True).alias("changed"), F.col("edited").alias("text")))).alias("version"),
    )
    keys = ["doc_id", "next_id", "n_chars", "edited_sha256"]
    each = fingerprints(both.select(*keys, "version.changed", "version.text"), *keys, "changed")
    whole = each.groupBy(*keys).agg(
        F.max(F.when(~F.col("changed"), F.col("fingerprint"))).alias("own"), F.max(F.when(F.col("changed"), F.col("fingerprint"))).alias("edited"), F.max("copies").alias("copies")
    )
    table = written(whole, "fingerprints")
    following = table.groupBy(F.col("doc_id").alias("next_id")).agg(F.max("own").alias("next"))
    repeated = table.join(following, "next_id", "left").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        F.coalesce(likeness(F.col("own"), F.col("next")), F.lit(0.0)).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """`edited_fingerprints` of the whole documents table."""
    return edited_fingerprints(documents(spark, root))
