"""Finding and masking personal data, with what the surrounding words give away about it.

Addresses, card numbers and phone numbers are found by pattern in every text. Masking them is not enough
where a word is hardly ever used without the same address or number: to a reader who knows the corpus, that
word still names it. So the corpus is asked how much of the information about each such entity the words of
its documents carry (pointwise mutual information over the entity's own information). Words that carry
nearly all of it are removed wherever they stand, those that carry much are generalised. Addresses of one
mail domain also count together, so that an address used once can be given away by what the domain's
other documents say.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.store import documents, written

#: What finds each kind. Repetition is possessive and starts are anchored, so long runs take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
#: A sign that stands in every match of a kind. Looking for it is far cheaper than trying the pattern.
SIGNS = {"email": "@", "phone": "+"}
#: A word that can give an entity away: three letters or more.
WORD = r"\p{L}{3,}+"
#: Bytes for each telling word in the table that tells which words can be telling ones, and its most bytes in all.
SPREAD, TABLE = 256, 1 << 20
#: Share of the information about an entity from which a word is generalised, and removed.
GENERALISE, REMOVE = 0.8, 0.95


def _running_total(numbers: Column) -> Column:
    """Sums of each element and all before it, by doubling steps."""
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers) + 1)).cast("int"))
    return F.aggregate(steps, numbers, lambda a, k: F.transform(a, lambda x, i: x + F.coalesce(F.get(a, i - F.pow(F.lit(2), k).cast("int")), F.lit(0))))


def matches(text: Column, pattern: str) -> Column:
    """All leftmost matches with begin and end in code points."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    both = F.zip_with(found, F.slice(between, 1, F.greatest(F.size(found), F.lit(1))), lambda m, left: F.struct(m.alias("match"), left.alias("left")))
    ends = _running_total(F.transform(both, lambda b: F.length(b["left"]) + F.length(b["match"])))
    return F.when(F.size(found) > 0, F.zip_with(both, ends, lambda b, end: F.struct(
        (end - F.length(b["match"])).alias("start"), end.alias("end"), b["match"].alias("match"),
    )))


def _is_valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda p: F.coalesce(p.try_cast("long") <= 255, F.lit(False)))
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def find_entities(docs: DataFrame) -> DataFrame:
    """Adds `entities`: all personal data found by pattern, in order of start, then kind.

    Each has start, kind (a number into KINDS), end and match.
    """
    for kind in KINDS:
        found = matches(F.col("text"), PATTERNS[kind])
        docs = docs.withColumn(f"_{kind}", F.when(F.contains("text", F.lit(SIGNS[kind])), found) if kind in SIGNS else found)
    each = [
        F.transform(
            F.filter(F.coalesce(F.col(f"_{kind}"), F.array().cast("array<struct<start:int,end:int,match:string>>")), lambda m: _is_valid(kind, m["match"])),
            lambda m: F.struct(m["start"].alias("start"), F.lit(n).alias("kind"), m["end"].alias("end"), m["match"].alias("match")),
        )
        for n, kind in enumerate(KINDS)
    ]
    return docs.withColumn("entities", F.sort_array(F.concat(*each))).drop(*(f"_{kind}" for kind in KINDS))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _uses(text: Column) -> Column:
    """Each different word of a text once, as term, with a hash of the words on both sides of one of its uses."""
    uses = F.transform(F.array(_words(text)), lambda ws: F.transform(ws, lambda w, i: F.struct(w.alias("term"), F.xxhash64(F.get(ws, i - 1), F.get(ws, i + 1)).alias("context"))))
    return F.transform(F.array(F.sort_array(uses[0])), lambda s: F.filter(s, lambda u, i: ~F.get(s, i - 1)["term"].eqNullSafe(u["term"])))[0]


def _names(entities: Column) -> Column:
    """The different entities of a document, and the domains of its mail addresses."""

    def named(e: Column) -> Column:
        mail = F.lower(e["match"])
        number = F.concat(e["kind"].cast("string"), F.lit(":"), F.regexp_replace(e["match"], "[^0-9.]", ""))
        return F.when(e["kind"] == 0, F.array(mail, F.concat(F.lit("@"), F.substring_index(mail, "@", -1)))).otherwise(F.array(number))

    return F.array_distinct(F.flatten(F.transform(entities, named)))


def telling_terms(found: DataFrame, docs: DataFrame) -> DataFrame:
    """term and disclosure for words that give much of some entity away; found has entities and uses.

    Disclosure is the mutual information of word and entity over the information of the entity, counted in
    documents, so it is 1 where the word never stands without it. The word and the entity must also meet
    more often than any word of the vocabulary would by chance. That takes few documents for a rare
    entity and more for a common one. Repeated copies of a passage are no evidence of their own.
    """
    named = found.filter(F.size("entities") > 0).select("key", F.explode(_names(F.col("entities"))).alias("entity"))
    again = named.groupBy("entity").agg(F.count("*").alias("beside")).filter("beside > 1")  # others have one context only
    # Entities find their documents before they meet any words, so an entity of very many documents is as spread as these.
    shared_by = named.join(again, "entity").groupBy("key").agg(F.collect_set(F.struct("entity", "beside")).alias("shared"))
    used = found.join(shared_by, "key").select(F.explode("shared").alias("s"), "uses").select("s.*", F.explode("uses").alias("u"))
    met = used.groupBy("entity", "beside", F.col("u.term").alias("term"))
    pairs = met.agg(F.count("*").alias("together"), F.min("u.context").alias("least"), F.max("u.context").alias("most")).filter("least < most")
    words = written(docs.select(F.explode(F.array_distinct(_words(F.col("text")))).alias("term")).groupBy("term").agg(F.count("*").alias("uses")), "words")
    totals = docs.agg(F.count("*").alias("all")).crossJoin(words.agg(F.count("*").alias("vocabulary")))
    known = F.log2(F.col("all") / F.col("beside"))
    shared = F.log2(F.col("together") * F.col("all") / (F.col("uses") * F.col("beside")))
    counted = pairs.join(words, "term").join(F.broadcast(totals)).filter(F.col("together") * known > F.log2("vocabulary"))  # one row
    return counted.groupBy("term").agg(F.max(F.when(known > 0, shared / known).otherwise(0.0)).alias("disclosure")).filter(F.col("disclosure") >= GENERALISE)


def _may_be(terms: DataFrame) -> Callable[[Column], Column]:
    """A test for words that passes all given terms and hardly any others.

    It is a Bloom filter that grows with the terms up to a fixed size. It is kept small because the text of a
    plan, which Spark's driver holds, repeats it wherever it is used.
    """
    size = min(TABLE, 1 << (SPREAD * terms.count()).bit_length())

    def places(word: Column) -> list[Column]:
        return [F.pmod(F.shiftrightunsigned(F.xxhash64(word), shift), F.lit(size)).cast("int") for shift in (0, 20, 40)]

    taken = bytearray(size)
    for row in terms.select(F.explode(F.array(*places(F.col("term")))).alias("place")).distinct().coalesce(1).toLocalIterator():  # at most TABLE numbers
        taken[row["place"]] = 1

    def test(word: Column) -> Column:
        first, second, third = (F.substring(F.lit(taken), place + 1, F.lit(1)) == F.lit(bytearray([1])) for place in places(word))
        return first & second & third

    return test


def find_personal_data(docs: DataFrame) -> DataFrame:
    """key, entities and telling words of every document; docs has doc_id and text without nulls.

    `key` is the doc_id and a hash of the text; `terms` holds start, end and whether to remove the word, for
    every place where a telling word stands outside the entities.
    """
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("key"), "text")
    found = written(find_entities(keyed).select("key", "entities", F.when(F.size("entities") > 0, _uses(F.col("text"))).alias("uses")), "personal-data")
    telling = written(telling_terms(found, docs), "telling-terms")
    # Texts stay where they are: only places of words that may be telling leave them.
    may_be = _may_be(telling)
    places = F.filter(matches(F.col("text"), WORD), lambda w: may_be(F.lower(w["match"])))
    hits = keyed.filter(F.exists(_words(F.col("text")), may_be)).select("key", F.explode(places).alias("w"))
    told = hits.select("key", F.lower("w.match").alias("term"), "w.start", "w.end").join(telling, "term")
    terms = told.groupBy("key").agg(F.sort_array(F.collect_set(F.struct("start", "end", (F.col("disclosure") >= REMOVE).alias("remove")))).alias("terms"))
    outside = F.filter("terms", lambda t: ~F.exists("entities", lambda e: (t["start"] < e["end"]) & (e["start"] < t["end"])))
    return found.join(terms, "key", "left").select("key", "entities", F.coalesce(outside, F.array().cast("array<struct<start:int,end:int,remove:boolean>>")).alias("terms"))


def _masked(text: Column, spans: Column) -> Column:
    """The text with each span (start, end, label; sorted by start) replaced by its label."""
    state = F.struct(F.lit(0).alias("at"), text.alias("rest"), F.lit("").alias("done"))

    def step(s: Column, span: Column) -> Column:
        keep, end = F.greatest(span["start"] - s["at"], F.lit(0)), F.greatest(span["end"], s["at"])
        label = F.when(span["start"] >= s["at"], span["label"]).otherwise("")
        return F.struct(end.alias("at"), F.substr(s["rest"], end - s["at"] + 1).alias("rest"), F.concat(s["done"], F.left(s["rest"], keep), label).alias("done"))

    return F.aggregate(spans, state, step, lambda s: F.concat(s["done"], s["rest"]))


def sanitise(docs: DataFrame) -> DataFrame:
    """The same rows and columns with personal data in `text` masked, as [EMAIL], [IP], [CARD] or [PHONE].

    Words that give an entity away become [WORD] or are removed. Texts without any, and null texts, stay
    as they are; repeated rows stay repeated. Columns may have any names besides doc_id and text.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    labels = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    entities = F.transform("entities", lambda e: F.struct(e["start"].alias("start"), e["end"].alias("end"), F.get(labels, e["kind"]).alias("label")))
    terms = F.transform("terms", lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), F.when(t["remove"], "").otherwise("[WORD]").alias("label")))
    found = find_personal_data(texts).filter((F.size("entities") > 0) | (F.size("terms") > 0))
    spans = found.groupBy("key").agg(F.first(F.sort_array(F.concat(entities, terms))).alias("spans"))
    spans = spans.select(F.col("key.doc_id").alias("_id"), F.col("key.hash").alias("_hash"), F.col("spans").alias("_spans"))
    joined = docs.join(spans, docs["doc_id"].eqNullSafe(spans["_id"]) & (F.xxhash64(docs["text"]) == spans["_hash"]), "left")
    text = F.when(spans["_spans"].isNull(), docs["text"]).otherwise(_masked(docs["text"], spans["_spans"]))
    return joined.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])


def report(docs: DataFrame) -> DataFrame:
    """What was found in each document: counts by kind, a digest of the pattern matches, and all spans.

    A span is written kind:start:end in code points, end exclusive, in order of start; a telling word has
    the kind term. A null text counts as empty.
    """
    found = find_personal_data(docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))
    names = F.array(*map(F.lit, [*KINDS, "term"]))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.transform("entities", lambda e: F.struct(e["start"].alias("start"), e["kind"].alias("kind"), e["end"].alias("end")))
    terms = F.transform("terms", lambda t: F.struct(t["start"].alias("start"), F.lit(len(KINDS)).alias("kind"), t["end"].alias("end")))
    return found.select(
        "key.doc_id",
        *[F.size(F.filter("entities", lambda e: e["kind"] == n)).cast("long").alias(f"n_{kind}") for n, kind in enumerate(KINDS)],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.sort_array(F.concat(base, terms))).alias("spans"),
    )


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """`report` of the whole documents table."""
    return report(documents(spark, root))
