"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes the rows its predecessor kept. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwforge.llm.common import written
from dwforge.llm.packing import packed_tokens
from dwforge.llm.pii import without_personal_data
from dwforge.llm.repeats import without_repeats
from dwforge.llm.repetition import without_repetitive
from dwforge.llm.simhash import one_per_group


def sized(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` matching a changed text."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def quality_rules(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drops documents that are too short or repeat themselves."""
    return without_repetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return one_per_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Cuts passages that occur more than once in the corpus."""
    return sized(without_repeats(docs))


def personal_data(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Masks personal data."""
    return sized(without_personal_data(docs))


def packing(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Packs the tokenized documents into training sequences; returns each piece's place and tokens."""
    return packed_tokens(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages over the documents in ``source``, each written before the next one reads it."""
    rows = spark.read.parquet(f"{source}/documents.parquet")
    for name, stage in STAGES:
        rows = written(stage(spark, rows, source), name.replace(" ", "-"))
    return rows
