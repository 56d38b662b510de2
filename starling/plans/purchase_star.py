"""The purchase star: product and country dimensions, and a fact of purchase lines that refers to them.

Keys are hashes of the member's code or name, so the fact needs no join to get them and a refresh never
renumbers. A line without a product or country has no key there and stays in the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators import keys as keyops
from starling.plans import staging
from starling.plans.exports import fresh_folder
from starling.plans.published import publish

MEASURES = ["invoice_number", "customer_id", "invoice_date", "quantity", "unit_price"]


def most_frequent(rows: DataFrame, key: str, value: str) -> DataFrame:
    """The value found on most rows of each key, NULL and '' left out; of equally frequent ones the first.

    Rows are counted per key and value before anything is compared, so a key with any share of the
    rows is spread over the tasks.
    """
    filled = F.when(F.col(value) != "", F.col(value))
    counts = rows.groupBy(key, filled.alias(value)).agg(F.count(value).alias("n"))
    best = F.min(F.when(F.col(value).isNotNull(), F.struct(-F.col("n"), F.col(value).alias("value"))))
    return counts.groupBy(key).agg(best["value"].alias(value))


def product_dimension(purchases: DataFrame) -> DataFrame:
    """product_id, stock_code and product: each code with the description most of its lines have."""
    named = most_frequent(purchases.where(F.col("stock_code").isNotNull()), "stock_code", "detail")
    keyed = keyops.with_keys(named.select("stock_code"), "product_id", name="stock_code")
    return keyed.join(named, "stock_code").select("product_id", "stock_code", F.col("detail").alias("product"))


def country_dimension(purchases: DataFrame) -> DataFrame:
    """country_id and country, as stored on the lines."""
    return keyops.with_keys(purchases.where(F.col("country").isNotNull()).select("country"), "country_id", name="country")


def purchase_fact(purchases: DataFrame) -> DataFrame:
    """Every loaded line with the keys of its product and country."""
    keys = {"product_id": "stock_code", "country_id": "country"}
    return purchases.select(*MEASURES, *[F.when(F.col(c).isNotNull(), keyops.hash_key(F.col(c))).alias(k) for k, c in keys.items()])


def joined(fact: DataFrame, products: DataFrame, countries: DataFrame) -> DataFrame:
    """The fact's lines with their product and country, and what each line is worth."""
    amount = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
    return fact.join(products, "product_id", "left").join(countries, "country_id", "left").select(
        "invoice_number", "customer_id", "invoice_date", "stock_code", "product", "country", "quantity", "unit_price", amount.alias("amount")
    )


def purchase_star(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the two dimensions and the fact below `target`; the written lines with their members."""
    target = target or fresh_folder(spark, "purchase-star")
    purchases = publish(staging.load_purchase_table(spark, root), f"{target}/purchases")
    return joined(
        publish(purchase_fact(purchases), f"{target}/fact"),
        publish(product_dimension(purchases), f"{target}/product"),
        publish(country_dimension(purchases), f"{target}/country"),
    )


#: The same result as one SQL statement over the loaded purchase lines.
PURCHASE_STAR_SQL = f"""WITH {staging.CONFORMED_PURCHASES_CTE},
labels AS (
  SELECT stock_code, detail AS product FROM loaded_purchases WHERE detail <> ''
  GROUP BY stock_code, detail
  QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, detail) = 1
)
SELECT invoice_number, customer_id, invoice_date, stock_code, product, country, quantity, unit_price,
       (quantity::DECIMAL(10,0) * unit_price)::DECIMAL(19,3) AS amount
FROM loaded_purchases LEFT JOIN labels USING (stock_code)"""
