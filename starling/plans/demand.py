"""How many units of each product will sell in the coming weeks.

One regression per week ahead is learnt from all products and all past weeks: how sales followed from the
product's recent weeks and from the same season a year before. Products with short histories so borrow
from the others. Sales are compared on a logarithmic scale, on which a doubling counts alike for all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.plans import staging
from starling.plans.exports import fresh_folder
from starling.plans.published import publish

#: Weeks ahead that are forecast.
AHEAD = 4
#: Past weeks over which sales are averaged.
SPANS = (1, 4, 13, 52)


def weekly_units(purchases: DataFrame) -> DataFrame:
    """stock_code, week (a Monday) and units sold, with a row for every week since the product's first sale.

    The last, unfinished week of the data is left out.
    """
    sold = purchases.where((F.col("quantity") > 0) & F.col("stock_code").isNotNull() & F.col("invoice_date").isNotNull() & ~F.coalesce(F.col("invoice_number").startswith("C"), F.lit(False)))
    week = F.date_trunc("week", F.col("invoice_date")).cast("date")
    units = sold.groupBy("stock_code", week.alias("week")).agg(F.sum("quantity").alias("units"))
    end = units.agg(F.date_sub(F.max("week"), 7).alias("end"))  # one row
    spans = units.groupBy("stock_code").agg(F.min("week").alias("first")).join(F.broadcast(end)).where(F.col("first") <= F.col("end"))
    weeks = spans.select("stock_code", F.explode(F.expr("sequence(first, end, INTERVAL 7 DAYS)")).alias("week"))
    return weeks.join(units, ["stock_code", "week"], "left").fillna(0, ["units"])


def _with_features(weekly: DataFrame) -> tuple[DataFrame, list[str]]:
    """Adds what was known at the end of each week, and the sales of the weeks ahead as ahead1, ahead2, ..."""
    by_week = Window.partitionBy("stock_code").orderBy("week")
    size = F.log1p(F.greatest(F.col("units"), F.lit(0)).cast("double"))
    features = {f"mean{n}": F.avg("size").over(by_week.rowsBetween(1 - n, 0)) for n in SPANS}
    season = {f"season{h}": F.coalesce(F.avg("size").over(by_week.rowsBetween(h - 53, h - 51)), F.avg("size").over(by_week.rowsBetween(-51, 0))) for h in range(1, AHEAD + 1)}
    targets = {f"ahead{h}": F.lead("size", h).over(by_week) for h in range(1, AHEAD + 1)}
    return weekly.withColumn("size", size).withColumns(features | season | targets), list(features)


def forecast(weekly: DataFrame) -> DataFrame:
    """stock_code, week and units expected in each of the weeks after the last, from weekly units per product.

    Every product of `weekly`, which is read several times, gets a number of at least 0.
    """
    known, recent = _with_features(weekly)
    last = known.agg(F.max("week").alias("last")).first()["last"]
    if last is None:
        return weekly.sparkSession.createDataFrame([], "stock_code string, week date, units double")
    found = []
    for h in range(1, AHEAD + 1):
        rows = VectorAssembler(inputCols=[*recent, f"season{h}"], outputCol="features").transform(known)
        past = rows.where(F.col(f"ahead{h}").isNotNull())
        now = rows.where(F.col("week") == F.lit(last))
        if past.isEmpty():  # a single week of data: it stands for the next ones
            said = now.withColumn("prediction", F.col("size"))
        else:
            said = LinearRegression(labelCol=f"ahead{h}", regParam=0.01).fit(past).transform(now)
        found.append(said.select("stock_code", F.date_add("week", 7 * h).alias("week"), F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("units")))
    return reduce(DataFrame.unionAll, found)


def product_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """`forecast` for every product in the purchase export under `root`."""
    return forecast(publish(weekly_units(staging.load_purchase_table(spark, root)), fresh_folder(spark, "weekly-units")))
