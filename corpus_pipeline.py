"""From raw documents to packed training sequences, in four stages.

Toxic documents go, one document of each group of near duplicates stays, personal data is masked, and
what is left is packed. Each stage is a function of (spark, docs, root) whose result is written and read
back as the next one's documents; `root` holds the tables that a stage needs besides them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm import neardup, packing, pii, toxicity
from starling.llm.store import documents, written
from starling.sources.tables import read_parquet_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that score as not toxic, by a model learnt from the labels table."""
    labels = read_parquet_table(spark, root, "labels")
    model = toxicity.fit(toxicity.labelled_sample(docs, labels.filter(~toxicity.held_out(F.col("doc_id")))))
    name = "score" + "_" * sum(map(len, docs.columns))  # a name that no column of the documents has
    return toxicity.score(docs, model, name).filter(F.col(name) < toxicity.TOXIC).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest doc_id of each class of near duplicates; a repeated row stays once."""
    kept = neardup.near_duplicate_classes(docs).select(F.col("class_id").alias("_kept")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept"]), "left_semi").dropDuplicates(["doc_id", "text"])


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents with personal data masked in their texts, and n_chars brought up to date."""
    masked = pii.sanitise(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents table under a root folder."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
