"""Strict date reading for text dates (the log date is stored as text)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def read_iso_day(text: Column) -> Column:
    """Text in the layout ``yyyy-MM-dd`` as a DATE; other layouts and impossible dates give NULL."""
    return F.when(text.rlike(_ISO_DAY), F.try_to_date(text, "yyyy-MM-dd"))


def read_day(text: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Text read as a DATE in the given layout; NULL when it does not read."""
    if fmt == "yyyy-MM-dd":
        return read_iso_day(text)
    return F.try_to_date(text, fmt)
