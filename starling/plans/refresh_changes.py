"""Bringing the stored purchase table up to date with a new full export, by its changes alone.

An export has no line ids and may hold equal lines, so the table is kept as different lines with their
number of copies. A refresh compares copies in one grouping of both, writes only the lines whose number
differs, and a line that is gone keeps an entry with no copies. The first load has nothing to compare with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starling import schemas
from starling.operators.keyed_table import KeyedTable
from starling.plans import staging
from starling.plans.exports import fresh_folder
from starling.plans.published import publish, split_refused
from starling.sources.tables import read_parquet_table, read_raw

LINE = staging.PURCHASE_COLUMNS


def purchase_copies(path: str) -> KeyedTable:
    """The stored table: each different purchase line with its number of copies, as of the latest refresh."""
    columns = StructType([*schemas.PURCHASE.fields, StructField("copies", LongType()), StructField("refresh", LongType())])
    return KeyedTable(path, columns, tuple(LINE), "refresh")


def stored_purchases(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the purchase table below `path`, repeats included."""
    copies = purchase_copies(f"{path}/lines").read(spark).where(F.col("copies") > 0)
    return copies.select(*LINE, F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")


def compare(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Lines whose number of copies differs: the line, before, after and what became of its product on the invoice.

    Both inputs are lines with `copies`. `change` is 'added' or 'removed' where all changed lines of the
    invoice and product gained or lost copies, and 'changed' where some gained and others lost. The lines
    that differ are written in between, as they are read twice and the grouping behind them covers both inputs.
    """
    none = F.lit(0).cast("long")
    both = earlier.select(*LINE, F.col("copies").alias("before"), none.alias("after")).unionAll(
        later.select(*LINE, none.alias("before"), F.col("copies").alias("after"))
    )
    differing = both.groupBy(*LINE).agg(F.sum("before").alias("before"), F.sum("after").alias("after")).where(F.col("before") != F.col("after"))
    changed = publish(differing, fresh_folder(earlier.sparkSession, "differing-lines"))
    entries = changed.groupBy(F.col("invoice_number").alias("invoice"), F.col("stock_code").alias("code")).agg(
        F.bool_or(F.col("after") > F.col("before")).alias("gained"), F.bool_or(F.col("after") < F.col("before")).alias("lost")
    )
    change = F.when(F.col("gained") & F.col("lost"), "changed").when(F.col("gained"), "added").otherwise("removed")
    same = F.col("invoice_number").eqNullSafe(F.col("invoice")) & F.col("stock_code").eqNullSafe(F.col("code"))
    return changed.join(entries, same).select(*LINE, "before", "after", change.alias("change"))


def added(lines: DataFrame) -> DataFrame:
    """What `compare` returns where there are no earlier lines."""
    return lines.select(*LINE, F.lit(0).cast("long").alias("before"), F.col("copies").alias("after"), F.lit("added").alias("change"))


def refresh(spark: SparkSession, path: str, export: DataFrame) -> DataFrame:
    """Bring the purchase table below `path` up to date with a full raw export; the changes.

    Refused lines are written beside the accepted ones, with the reason. The same export again has no
    changes. A refresh that failed before its end can be repeated.
    """
    checked = staging.conform_purchases(export)
    raw = [c for c in checked.columns if c.startswith(staging.RAW_PREFIX)]
    rows = publish(split_refused(checked, LINE, raw), f"{path}/exports", "refused")
    later = rows.where(~F.col("refused")).groupBy(*LINE).agg(F.count(F.lit(1)).alias("copies"))
    table = purchase_copies(f"{path}/lines")
    latest = table.parts(spark)[0]
    changes = publish(compare(table.read(spark), later) if latest else added(later), f"{path}/changes")
    current = changes.select(*LINE, F.col("after").alias("copies"), F.lit(latest + 1).cast("long").alias("refresh"))
    table.merge(current, one_per_key=True)
    return changes


def purchase_refresh_changes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the purchase export, then refresh it with the next day's; what that changed."""
    target = target or fresh_folder(spark, "purchase-refresh")
    following = read_parquet_table(spark, root, "user_purchase_next")
    refresh(spark, target, read_raw(spark, root, "user_purchase"))
    return refresh(spark, target, following)


def _loaded_sql(source: str, name: str) -> str:
    """The statement that loads purchases, reading another table and naming its steps anew."""
    steps = ("purchases_raw", "purchases_typed", "conformed_purchases", "loaded_purchases")
    text = staging.CONFORMED_PURCHASES_CTE.replace("FROM user_purchase", f"FROM {source}")
    for step in steps:
        text = text.replace(step, f"{name}_{step}")
    return text


#: The same result as one SQL statement over both exports.
PURCHASE_REFRESH_CHANGES_SQL = f"""WITH {_loaded_sql("user_purchase", "earlier")},
{_loaded_sql("user_purchase_next", "later")},
counted AS (
  SELECT {", ".join(LINE)}, sum(b)::BIGINT AS before, sum(a)::BIGINT AS after
  FROM (SELECT *, 1 AS b, 0 AS a FROM earlier_loaded_purchases UNION ALL SELECT *, 0, 1 FROM later_loaded_purchases)
  GROUP BY ALL HAVING sum(b) <> sum(a)
)
SELECT *, CASE WHEN min(after - before) OVER own > 0 THEN 'added' WHEN max(after - before) OVER own < 0 THEN 'removed' ELSE 'changed' END AS change
FROM counted WINDOW own AS (PARTITION BY invoice_number, stock_code)"""
