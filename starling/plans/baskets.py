"""Products that are bought together.

The work per invoice grows with the square of its products, so an invoice is never expanded into its
pairs by one task. Its products are dealt into groups of bounded size, and each pair of groups is a
row of its own that any task can expand. Pairs are counted once, for the smaller code first, and
partly summed before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.plans import staging

#: Products of an invoice that are paired at once with each other or with as many others.
GROUP = 256


def baskets(purchases: DataFrame) -> DataFrame:
    """The different products of each invoice, without cancellations and returned units."""
    sold = (F.col("quantity") > 0) & F.col("stock_code").isNotNull() & ~F.col("invoice_number").startswith("C")
    return purchases.filter(sold).select("invoice_number", "stock_code").distinct()


def pair_counts(lines: DataFrame, group: int = GROUP) -> DataFrame:
    """How many invoices hold both products, for each pair that shares one: a, b and together, with a < b.

    `lines` has each product of an invoice_number once.
    """
    sizes = lines.groupBy("invoice_number").agg(F.ceil(F.count(F.lit(1)) / group).alias("parts"))
    dealt = lines.join(sizes, "invoice_number").withColumn("part", F.pmod(F.xxhash64("stock_code"), F.col("parts")))
    groups = dealt.groupBy("invoice_number", "parts", "part").agg(F.collect_list("stock_code").alias("codes"))
    alone = groups.filter(F.col("parts") == 1).select(F.lit(True).alias("same"), "codes", F.col("codes").alias("other_codes"))
    split = groups.filter(F.col("parts") > 1)
    other = split.select("invoice_number", F.col("part").alias("other_part"), F.col("codes").alias("other_codes"))
    met = split.join(other, "invoice_number").filter(F.col("part") <= F.col("other_part")).repartition("invoice_number", "part", "other_part")
    both = alone.unionAll(met.select((F.col("part") == F.col("other_part")).alias("same"), "codes", "other_codes"))
    ones = both.select("same", F.explode("codes").alias("a"), "other_codes").select("same", "a", F.explode("other_codes").alias("b"))
    pairs = ones.filter(~F.col("same") | (F.col("a") < F.col("b")))
    return pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count(F.lit(1)).alias("together"))


def companions(purchases: DataFrame, best: int = 5, group: int = GROUP) -> DataFrame:
    """For each product, the others that share most invoices with it.

    Returns stock_code, rank, other_code, together (shared invoices), share (of the product's
    invoices) and lift (share over the other's share of all invoices). Equal numbers rank by code.
    """
    lines = baskets(purchases)
    single = lines.groupBy("stock_code").agg(F.count(F.lit(1)).alias("invoices"))
    total = lines.select("invoice_number").distinct().agg(F.count(F.lit(1)).alias("all_invoices"))  # one row
    pairs = pair_counts(lines, group)
    ways = F.explode(F.array(F.struct(F.col("a").alias("stock_code"), F.col("b").alias("other_code")), F.struct(F.col("b").alias("stock_code"), F.col("a").alias("other_code"))))
    order = Window.partitionBy("stock_code").orderBy(F.desc("together"), "other_code")
    ranked = pairs.select(ways.alias("way"), "together").select("way.*", "together").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    share = F.col("together") / F.col("invoices")
    return (
        ranked.join(single, "stock_code")
        .join(single.select(F.col("stock_code").alias("other_code"), F.col("invoices").alias("other_invoices")), "other_code")
        .join(F.broadcast(total))
        .select("stock_code", "rank", "other_code", "together", share.alias("share"), (share / (F.col("other_invoices") / F.col("all_invoices"))).alias("lift"))
    )


def also_bought(spark: SparkSession, root: str) -> DataFrame:
    """`companions` of every product in the purchase export under `root`."""
    return companions(staging.load_purchase_table(spark, root))


#: The same result as one SQL statement over the loaded purchase lines.
ALSO_BOUGHT_SQL = f"""WITH {staging.CONFORMED_PURCHASES_CTE},
lines AS (
  SELECT DISTINCT invoice_number, stock_code FROM loaded_purchases
  WHERE quantity > 0 AND stock_code IS NOT NULL AND NOT starts_with(invoice_number, 'C')
),
single AS (SELECT stock_code, count(*) AS invoices FROM lines GROUP BY stock_code),
pairs AS (
  SELECT a.stock_code, b.stock_code AS other_code, count(*) AS together
  FROM lines a JOIN lines b ON a.invoice_number = b.invoice_number AND a.stock_code <> b.stock_code
  GROUP BY ALL
)
SELECT p.stock_code, row_number() OVER (PARTITION BY p.stock_code ORDER BY together DESC, other_code)::INTEGER AS rank,
       other_code, together, together / s.invoices AS share,
       together / s.invoices / (o.invoices / (SELECT count(DISTINCT invoice_number) FROM lines)) AS lift
FROM pairs p JOIN single s ON s.stock_code = p.stock_code JOIN single o ON o.stock_code = p.other_code
QUALIFY rank <= 5"""
