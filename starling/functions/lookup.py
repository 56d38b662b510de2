"""Small fixed lookups expressed as literal maps (no join, no Python)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Browser implied by each operating system name a review log may carry.
OS_TO_BROWSER = {
    "Microsoft Windows": "Chrome",
    "Linux": "Firefox",
    "Apple iOS": "Safari",
    "Apple MacOS": "Safari",
    "Google Android": "Chrome",
}


def map_lookup(key: Column, table: dict) -> Column:
    """Value of ``key`` in ``table``, or NULL when the key is absent or NULL."""
    if not table:
        return F.lit(None).cast("string")
    pairs = []
    for k, v in table.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)
