"""Learned models: spending segments of customers and a review sentiment classifier.

Both are Spark ML pipelines, trained and applied as distributed jobs: features
come from DataFrame aggregates, k-means and logistic regression iterate over
cached partitions, and scoring is a map over every row.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF,
    RegexTokenizer,
    SQLTransformer,
    StandardScaler,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.text import keyword_flag
from starling.plans import purchase_analytics, staging
from starling.sources.tables import read_raw

SEGMENTS = 4
SEED = 7
SEGMENT_FEATURES = ["log_spend", "log_lines", "log_invoices", "log_products", "return_share"]


def _signed_log(c):
    return F.signum(c) * F.log1p(F.abs(c))


def customer_features(purchases: DataFrame) -> DataFrame:
    """Per customer: spend, lines, invoices, distinct products and the share of returned lines."""
    p = purchases.where(F.col("customer_id").isNotNull())
    agg = p.groupBy("customer_id").agg(
        F.coalesce(purchase_analytics.exact_sum(), F.lit(0)).cast("double").alias("spend"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("invoice_number").alias("invoices"),
        F.count_distinct("stock_code").alias("products"),
        F.count(F.when(F.col("quantity") < 0, F.lit(1))).alias("return_lines"),
    )
    return agg.select(
        "customer_id", "spend", "lines", "invoices", "products",
        _signed_log(F.col("spend")).alias("log_spend"),
        F.log1p("lines").alias("log_lines"), F.log1p("invoices").alias("log_invoices"),
        F.log1p("products").alias("log_products"),
        (F.col("return_lines") / F.col("lines")).alias("return_share"),
    )


def segment_customers(purchases: DataFrame, k: int = SEGMENTS, seed: int = SEED) -> DataFrame:
    """K-means segments over standardised customer features; one row per customer."""
    features = customer_features(purchases)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=50),
    ])
    model = pipeline.fit(features)
    return model.transform(features).select(
        "customer_id", F.col("segment").cast("int").alias("segment"),
        F.col("spend").cast("decimal(38,3)").alias("spend"), "lines", "invoices", "products")


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Spending segments of the customers in the loaded purchase table."""
    return segment_customers(staging.load_purchase_table(spark, root))


# Distinct four-character pieces of every distinct word (a shorter word is its own piece).
WORD_PIECES_SQL = (
    "SELECT *, array_distinct(flatten(transform(array_distinct(words), "
    "w -> transform(sequence(1, greatest(length(w) - 3, 1)), i -> substring(w, i, 4))))) AS pieces "
    "FROM __THIS__"
)


def sentiment_pipeline(num_features: int = 1 << 18) -> Pipeline:
    """Case-kept words cut into four-character pieces, hashed as presence flags, into an L1 logistic regression.

    Pieces let the model see a keyword inside longer words ("goodbye") while
    keeping one feature vector per review over the whole text; the L1 penalty
    keeps the few pieces that carry the signal.
    """
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\W+", toLowercase=False),
        SQLTransformer(statement=WORD_PIECES_SQL),
        HashingTF(inputCol="pieces", outputCol="features", numFeatures=num_features, binary=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001,
                           elasticNetParam=1.0),
    ])


def train_and_score(reviews: DataFrame, keyword: str = "good", holdout: float = 0.2,
                    seed: int = SEED) -> tuple[DataFrame, float]:
    """Learn the keyword flag from review text; score every review.

    Returns the scored reviews and the accuracy on the held-out share of
    reviews that the model did not see in training (one aggregate, no data
    brought to the driver).
    """
    labelled = reviews.select(
        F.col("id_review").alias("review_id"), F.col("cid").alias("user_id"),
        F.coalesce(F.col("review_str"), F.lit("")).alias("text"),
        keyword_flag(F.col("review_str"), keyword).cast("double").alias("label"),
    )
    train, test = labelled.randomSplit([1 - holdout, holdout], seed)
    train = train.persist()
    try:
        model = sentiment_pipeline().fit(train)
    finally:
        train.unpersist()
    hits = model.transform(test).agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a"))
    accuracy = hits.first()["a"]
    scored = model.transform(labelled).select(
        "review_id", "user_id", F.col("label").cast("int").alias("positive_review"),
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("predicted"),
    )
    return scored, accuracy


def review_sentiment_model(spark: SparkSession, root: str) -> DataFrame:
    """Every review scored by a classifier learned from the keyword flag."""
    scored, _ = train_and_score(read_raw(spark, root, "movie_review"))
    return scored
