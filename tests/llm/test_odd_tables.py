"""Every operator and stage on empty tables, and on tables whose other columns have names it uses itself."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from conftest import data_dir
from dwforge.llm import factorisation, packing, periodic, pieces, pii, repeats, repetition, secrets, simhash, urls, vectors, warc

#: Names of columns that operators make on the way or return.
OWN_NAMES = ["bits", "node", "component", "component_id", "fingerprint", "host", "path", "rule", "verdict", "score", "quality", "length", "piece",
             "start", "ids", "number", "fill", "members", "digest", "payload", "original", "stored", "offset", "folder", "spans", "k1", "k2", "trigger",
             "segmentations", "copies", "first", "leader", "key", "runs", "kept", "n_words", "sequence_id", "value"]


def labels(spark):
    return spark.read.parquet(f"{data_dir('sf0.001')}/labels.parquet")


OPERATORS = {
    "simhash": ("documents", simhash.simhash_groups), "repetition": ("documents", repetition.repetition_verdicts),
    "repeats": ("documents", repeats.repeated_passages), "personal data": ("documents", pii.personal_data),
    "packing": ("documents", packing.packed_documents), "pieces": ("documents", lambda d: pieces.encoded_texts(d, pieces.default_model())),
    "quality": ("documents", lambda d: factorisation.quality_scores(d, labels(d.sparkSession))), "runs": ("documents", periodic.periodic_runs),
    "secrets": ("documents", lambda d: secrets.text_secrets(d, secrets.learned_ratios(d))), "urls": ("pages", urls.url_verdicts),
    "archives": ("pages", warc.archived_pages), "vectors": ("embeddings", vectors.similar_vectors),
} | {f"stage {name}": ("documents", lambda d, stage=stage: stage(d.sparkSession, d, "")) for name, stage in corpus_pipeline.STAGES}


def digest(rows, columns):
    return rows.select(F.count("*"), F.sum(F.xxhash64(F.to_json(F.struct(*columns))).cast("decimal(38,0)"))).first()


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    table, operator = OPERATORS[name]
    assert operator(spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").limit(0)).count() == 0


@pytest.mark.parametrize("name", OPERATORS)
def test_clashing_columns_change_nothing(spark, name):
    table, operator = OPERATORS[name]
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").coalesce(1)
    more = rows.select("*", *(F.lit("x").alias(c) for c in OWN_NAMES if c not in rows.columns))
    want = operator(rows)
    columns = [c for c in want.columns if c != "sequence_id"]
    assert digest(operator(more), columns) == digest(want, columns)
