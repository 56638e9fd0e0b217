"""The corpus jobs over a folder of source tables; each returns one row per row of its table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwforge.llm.factorisation import quality_scores
from dwforge.llm.packing import packed_documents
from dwforge.llm.pieces import default_model, encoded_texts
from dwforge.llm.pii import personal_data
from dwforge.llm.repeats import repeated_passages
from dwforge.llm.repetition import repetition_verdicts
from dwforge.llm.secrets import BASE, learned_ratios, text_secrets
from dwforge.llm.simhash import simhash_groups
from dwforge.llm.urls import url_verdicts
from dwforge.llm.vectors import similar_vectors
from dwforge.llm.warc import archived_pages


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by two differing bits at most."""
    return simhash_groups(table(spark, source, "documents"))


def page_url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Which page URLs a crawl may use, by rule or by alias."""
    return url_verdicts(table(spark, source, "pages"))


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """The probability that each document is of good quality, learned from the labelled ones."""
    return quality_scores(table(spark, source, "documents"), table(spark, source, "labels"))


def training_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Where each piece of each tokenized document stands in the packed training sequences."""
    return packed_documents(table(spark, source, "documents"))


def page_archive(spark: SparkSession, source: str) -> DataFrame:
    """All pages, archived as WARC with copies stored once, as read back from the archives."""
    return archived_pages(table(spark, source, "pages"))


def document_personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Where each document holds personal data, and how much of which kind."""
    return personal_data(table(spark, source, "documents"))


def document_pieces(spark: SparkSession, source: str) -> DataFrame:
    """The SentencePiece ids of each document, in its best segmentations."""
    return encoded_texts(table(spark, source, "documents"), default_model())


def near_duplicate_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Groups of embeddings linked by a high cosine, and each one's number of links."""
    return similar_vectors(table(spark, source, "embeddings"))


def document_repeats(spark: SparkSession, source: str) -> DataFrame:
    """How much of each document repeats passages found elsewhere in the corpus, and what is left."""
    return repeated_passages(table(spark, source, "documents"))


def document_repetition(spark: SparkSession, source: str) -> DataFrame:
    """Which documents repeat themselves too much, or are too short, to train on."""
    return repetition_verdicts(table(spark, source, "documents"))


def document_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Where each document holds secrets, how many of each announced kind, and a digest of these."""
    docs = table(spark, source, "documents")
    found = text_secrets(docs, learned_ratios(docs))

    def joined(spans: str | Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select(
        "doc_id", *(F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in BASE),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(*BASE))).cast("binary"), 256).alias("base_sha256"), joined("spans").alias("spans"))
