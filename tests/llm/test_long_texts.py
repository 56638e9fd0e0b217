"""Texts of several MB that repeat one character or word, or have no blanks: every text operator and stage
ends, with the right result. The texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from dwforge.llm import packing, pieces, pii, repeats, repetition, simhash

RNG = random.Random(4)
TEXTS = ["a" * 3_000_000, "la " * 1_000_000, "".join(RNG.choices("abcdefghijklmnopqrstuvwxyz", k=1_000_000)), "a short text"]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    folder = f"{tmp_path_factory.mktemp('long')}/documents.parquet"
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(folder)
    return spark.read.parquet(folder)


def by_id(rows):
    return [r for _, r in sorted((r.doc_id, r) for r in rows.collect())]


def test_counts_and_groups(docs):
    assert [r.n_words for r in by_id(repetition.repetition_verdicts(docs))] == [1, 1_000_000, 1, 3]
    assert [r.n_repeat_words for r in by_id(repetition.repetition_verdicts(docs))] == [0, 1_000_000, 0, 0]
    assert [r.component_id for r in by_id(simhash.simhash_groups(docs))] == [0, 1, 2, 3]


def test_repeats(docs):
    # every 200 bytes of the first two occur again one or three bytes on
    assert [(r.n_bytes, r.n_removed, r.n_spans) for r in by_id(repeats.repeated_passages(docs))] == [
        (3_000_000, 3_000_000, 1), (3_000_000, 3_000_000, 1), (1_000_000, 0, 0), (12, 0, 0)]


def test_personal_data(spark, docs):
    assert [r.spans for r in by_id(pii.personal_data(docs))] == [""] * 4
    name, word = "n" * 1_000_000, "p" * 1_000_000
    secret = spark.createDataFrame([(1, f"http://{name}:{word}@host/ " + "http://" * 200_000)], "doc_id long, text string")
    assert pii.personal_data(secret).first().spans == f"login:7:{8 + 2_000_000}"


def test_tokens_and_pieces(docs):
    packed = packing.packed_documents(docs)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
    rows = by_id(pieces.encoded_texts(docs.where("doc_id > 0"), pieces.default_model()))
    assert all(r.round_trip and len(r.segmentations) == pieces.BEST for r in rows)


def test_pipeline(spark, docs):
    rows = docs
    for _, stage in corpus_pipeline.STAGES[1:]:
        rows = stage(spark, rows, "")
    assert {r.doc_id for r in rows.select("doc_id").distinct().collect()} == {0, 1, 2, 3}
