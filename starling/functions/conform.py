"""Conversions of raw export text to declared database types.

Each ``parse_*`` function returns a pair ``(value, ok)``: the typed value and a
boolean that is false when a non-empty input does not fit the type.  NULL or
empty (after trimming spaces) input gives ``(NULL, true)``: a missing value is
allowed, an unreadable one is not.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?[0-9]+(\.0*)?\z"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# (start, length) of year, month, day, hour, minute and second in that layout.
_TIMESTAMP_FIELDS = [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)]


def _blank(t: Column) -> Column:
    return t.isNull() | (t == F.lit(""))


def parse_int(raw: Column) -> tuple[Column, Column]:
    """32-bit integer; a zero fraction is allowed (``17850.0`` reads as 17850)."""
    t = F.trim(raw)
    # The pattern admits only a zero fraction, so the decimal cast never rounds.
    value = F.when(t.rlike(_INTEGER), t.try_cast("decimal(38,0)").try_cast("int"))
    return value, _blank(t) | value.isNotNull()


def parse_decimal(raw: Column, precision: int = 8, scale: int = 3) -> tuple[Column, Column]:
    """Decimal rounded half away from zero to ``scale`` places; out of range fails."""
    t = F.trim(raw)
    value = F.when(t.rlike(_DECIMAL), t.try_cast(f"decimal({precision},{scale})"))
    return value, _blank(t) | value.isNotNull()


def parse_timestamp(raw: Column) -> tuple[Column, Column]:
    """``yyyy-MM-dd HH:mm:ss`` as TIMESTAMP_NTZ; impossible calendar times fail."""
    t = F.trim(raw)
    part = [F.substring(t, pos, n).try_cast("int") for pos, n in _TIMESTAMP_FIELDS]
    in_range = (part[3] < 24) & (part[4] < 60) & (part[5] < 60)
    value = F.when(
        t.rlike(_TIMESTAMP) & in_range,
        F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4], part[5]),
    )
    return value, _blank(t) | value.isNotNull()


def fits_length(c: Column, limit: int) -> Column:
    """True when the text has at most ``limit`` characters (NULL fits)."""
    return c.isNull() | (F.char_length(c) <= F.lit(limit))
