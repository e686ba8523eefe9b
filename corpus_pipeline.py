"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, root), where root holds the tables, and works
on what the stage before it kept.  Its result is written as Parquet and read
again, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentalytics.llm import near_duplicates, packing, quality_classifier, quality_rules, secrets
from rentalytics.plans.workspace import run_dir
from rentalytics.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove bad lines and the documents that lose too much."""
    return quality_rules.keep_quality(docs)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that the classifier finds good, learning from the
    ``labels`` table."""
    return quality_classifier.keep_good(docs, read_table(spark, root, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return secrets.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near duplicates", remove_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; the result is that of
    ``packing.pack``."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
