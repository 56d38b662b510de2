"""Text expressions: keyword flags, trimming and token replacement."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing ASCII white space (space, tab, line breaks, form feed).
_EDGE_SPACE = r"^\s+|\s+$"


def keyword_flag(text: Column, keyword: str = "good") -> Column:
    """1 when ``text`` contains ``keyword`` as an exact, case-sensitive substring, else 0.

    NULL, empty and blank text give 0.  No tokenising, case folding or Unicode
    normalisation: ``goodbye`` and ``not good`` match, ``Good`` does not.
    """
    return F.when(text.contains(keyword), F.lit(1)).otherwise(F.lit(0)).cast("int")


def trim_to_null(c: Column) -> Column:
    """Strip surrounding white space; an empty result becomes NULL."""
    return F.nullif(F.regexp_replace(c, _EDGE_SPACE, ""), F.lit(""))


def replace_all(c: Column, old: str, new: str) -> Column:
    """Replace every occurrence of the literal ``old`` by ``new``; NULL stays NULL."""
    return F.replace(c, F.lit(old), F.lit(new))
