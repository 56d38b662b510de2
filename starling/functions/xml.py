"""XML shredding of one-document-per-cell text columns with the built-in parser."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"


def record_schema(tags: list[str], record_tag: str) -> str:
    """DDL of a document whose root holds ``record_tag`` records with string ``tags``.

    The records are read as an array so that, when a root holds several records,
    the first one can be chosen (a plain struct would keep the last).
    """
    fields = ",".join(f"`{t}`:string" for t in tags)
    return f"struct<`{record_tag}`:array<struct<{fields}>>,`{CORRUPT}`:string>"


def parse_document(doc: Column, tags: list[str], record_tag: str = "log") -> Column:
    """Parse each XML cell once into ``struct<record_tag: array<struct<tags>>, _corrupt_record>``.

    Text is kept exactly (no trimming of surrounding spaces), entities are
    decoded, the last of a repeated tag wins and unknown tags are ignored.
    Malformed documents are not raised: their text lands in ``_corrupt_record``.
    An empty element reads as the empty string and a missing one as NULL, so the
    two stay distinguishable.
    """
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT,
        "ignoreSurroundingSpaces": "false",
    }
    return F.from_xml(doc, record_schema(tags, record_tag), options)


def first_record(parsed: Column, record_tag: str = "log") -> Column:
    """The first record of a parsed document, NULL when it has none."""
    return F.get(parsed.getField(record_tag), 0)


_SKIP = r"(?:\s|<\?(?:(?!\?>).)*+\?>|<!--(?:(?!-->).)*+-->|<!DOCTYPE[^>]*+>)*+"
_FIRST_CHILD = rf"(?s)^{_SKIP}<[^\s/>]++[^>]*+>(?:[^<]|<\?(?:(?!\?>).)*+\?>|<!--(?:(?!-->).)*+-->)*+<([^\s/>!?]++)"


def with_first_child_named(doc: Column, record_tag: str = "log") -> Column:
    """The document with its root's first child renamed to ``record_tag``, whatever its name was."""
    child = F.regexp_extract(doc, _FIRST_CHILD, 1)
    name = F.concat(F.lit("<(/?)\\Q"), child, F.lit("\\E(?=[\\s/>])"))
    return F.when((child == "") | (child == record_tag), doc).otherwise(
        F.regexp_replace(doc, name, F.lit(f"<$1{record_tag}")))


def ends_with_root(doc: Column) -> Column:
    """True when nothing but white space, comments and instructions follows the root element."""
    root = F.regexp_extract(doc, rf"(?s)^{_SKIP}<([^\s/>]++)", 1)
    closing = F.call_function("substring_index", doc, F.concat(F.lit("</"), root), F.lit(-1))
    return closing.rlike(rf"(?s)^\s*+>{_SKIP}\z")


def has_tag(doc: Column, tag: str) -> Column:
    """True when the document has the tag in exactly this letter case."""
    return doc.contains(f"<{tag}>") | doc.rlike(rf"<{tag}[\s/]")
