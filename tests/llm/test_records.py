"""Packing, pieces, archives, URL rules, embeddings and the classifier, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from conftest import data_dir
from dwforge.llm import factorisation, packing, pieces, urls, vectors, warc
from dwforge.llm.common import connected_components


def test_components(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 450)] + [(500, i) for i in range(501, 700)]
    root = {n: n for e in edges for n in e if e[0] != e[1]}
    for _ in range(60):
        for a, b in edges:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    found = connected_components(spark.createDataFrame([*edges, (None, 3)], "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(root.items())


@pytest.mark.parametrize("local", [packing.LOCAL, 40])
def test_packing(spark, local, monkeypatch):
    monkeypatch.setattr(packing.pack, "__defaults__", (packing.CAPACITY, local))
    rng = random.Random(2)
    texts = [None, "", "<|endoftext|> a", *(" ".join(rng.choices(["the", "é", "\n", "x1"], k=rng.choice([3, 500, 1500, 5000]))) for _ in range(150))]
    rows = packing.packed_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    source = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    by_sequence = {}
    for i, text in enumerate(texts):
        ids = np.array([*source.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 2048))) and all(r.length == 2048 for r in own[1:])
        at = 0
        for r in own:
            assert r.start == at and r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
            by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert at == len(ids)
    for members in by_sequence.values():
        at = 0
        for offset, length in sorted(members):
            assert offset == at
            at += length
        assert at <= 2048
    at_once = len(packing.best_fit([r.length for r in rows], 2048))
    assert len(by_sequence) == at_once if local == packing.LOCAL else len(by_sequence) <= 1.1 * at_once


def test_sequences_hold_the_ids(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "d"), (3, "e f")], "doc_id long, text string")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    cut = packing.with_numbers(packing.token_pieces(docs, vocabulary, with_ids=True), vocabulary)
    whole = packing.sequences(packing.pack(cut)).collect()
    assert len(whole) == 1 and sorted(whole[0].ids) == sorted(i for r in cut.collect() for i in r.ids)


def test_pipeline_returns_the_tokens(spark, tmp_path):
    rng = random.Random(8)
    texts = [" ".join(rng.choices([f"{a}{b}" for a in "bcdfgk" for b in "aeiou"], k=k)) for k in (90, 300, 5000)]
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[0][::-1]), (None, texts[1][::-1])], "doc_id long, text string")
    rows = corpus_pipeline.packing(spark, docs, "").collect()
    encode = packing.encoder(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    assert all(len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in rows)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert encode.decode([t for r in own for t in r.ids][:-1]) == text
    assert sorted(encode.decode(r.ids[:-1]) for r in rows if r.doc_id is None) == sorted(t[::-1] for t in texts[:2])
    docs.where("doc_id < 3").write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).where("size(ids) = length").collect()} == {0, 1, 2}


def test_best_segmentations(spark):
    own = pieces.Segmenter(pieces.default_model())

    def every(rest, score=0.0):
        if not rest:
            return [score]
        found = []
        for size in range(1, len(rest) + 1):
            if rest[:size] in own.score or size == 1:
                found += every(rest[size:], score + (own.score[rest[:size]] if rest[:size] in own.score else own.single(rest[0])))
        return found

    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choices(["the", "a", " ", "  ", "in", "é", "\n", "😀", "▁", "\x00"], k=rng.randint(1, 5)))[:11]
        want = sorted(every("▁" + text.replace("▁", pieces.LITERAL).replace(" ", "▁")), reverse=True)
        for n in (1, 4):
            _, ids, ways = own.encode([text], n)[0]
            assert own.decode(ids.tolist()) == text
            assert [w[0] for w in ways] == pytest.approx(want[:n])
    rows = pieces.encoded_texts(spark.createDataFrame([(1, None), (2, ""), (3, "x " * 900)], "doc_id long, text string"), pieces.default_model()).collect()
    assert all(r.round_trip for r in rows) and [r.n_pieces for r in rows][:2] == [0, 0]


def test_first_segmentation_is_the_models_own(spark):
    texts = [r.text for r in spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").collect()]
    texts += ["  two  blanks ", " ", "   ", "a\n b\t c", "é😀 \x00", None, "", "xyz" * 2000, "a" * 100_000, "la " * 100_000]
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    rows = pieces.encoded_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), pieces.default_model()).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.segmentations[0].ids == model.encode(texts[r.doc_id] or "") and r.round_trip


def test_encoded_tables_decode(spark):
    rng = random.Random(9)
    texts = [None, "", " a", *("".join(rng.choices(["the", "aa", " ", "in", "é", "\n", "😀", "▁"], k=rng.randint(1, 40))) for _ in range(200))]
    own = pieces.segmenter(pieces.default_model())
    score = {i: own.score[p] for p, i in own.ids.items()}
    rows = pieces.encoded_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), pieces.default_model())
    for r in rows.collect():
        ways = [tuple(s.ids) for s in r.segmentations]
        assert len(set(ways)) == len(ways) and len(ways[0]) == r.n_pieces
        for s in r.segmentations:
            assert own.decode(s.ids) == (texts[r.doc_id] or "")
            assert s.score == pytest.approx(sum(score.get(i, own.spelled) for i in s.ids))
    last = rows.select("doc_id", F.expr("if(doc_id = 0, null, element_at(segmentations, -1).ids)").alias("ids"))
    assert {r.doc_id: r.text for r in pieces.decoded_texts(last, pieces.default_model()).collect()} == dict(enumerate(texts))


def test_archives(spark):
    big = "ü" * 500
    pages = [(1, "http://a/1", big), (2, None, "small"), (3, "http://a/\r\n3", big), (4, "http://a/4", None), (5, "u", "small"), (None, "n", big), (6, "é", big)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write_archives(rows)
    found = {r.page_id: r for r in warc.read_records(index).collect()}
    for page, _, html in pages:
        data = (html or "").encode()
        copy = html == big and page != 6
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (found[page].record_type, found[page].refers_to) == (("revisit", 6) if copy else ("response", None))
        assert found[page].payload == (None if copy else data)
    assert {r.page_id for r in warc.read_records(index.where("page_id in (2, 5)")).collect()} == {2, 5}
    assert warc.archived_pages(rows.limit(0)).count() == 0


def test_url_rules_and_aliases(spark):
    pages = [
        (1, "http://a.io/x", "<link rel='canonical' href='/y'>", None, "block"),
        (2, "http://a.io/y#part", '<meta http-equiv="refresh" content="0; url=https://b.net/z">', None, "block"),
        (3, "HTTP://WWW.Example.NET/en/1", None, "example.net/en/", "allow"),
        (4, "http://example.net/de/1", "", "net/", "block"),
        (5, "http://badexample.com/de/", "", None, "allow"),
        (6, "http://c.io/d/e", "<LINK href=f rel=canonical>", None, "allow"),
        (7, "http://c.io/d/f", '<link rel="canonical" href="//q.net/1">', None, "allow"),
        (8, "http://c.io/d/f", '<link rel="canonical" href="http://x.org/fr/">', None, "allow"),
        (9, None, None, None, "allow"), (10, "no url", "", None, "allow"), (11, "http://b.net", "", None, "allow"),
        (12, "http://r.io/", "", None, "block"),
    ]
    rows = spark.createDataFrame([p[:3] for p in pages], "page_id long, url string, html string")
    redirects = spark.createDataFrame([("http://r.io/", "http://s.io/"), ("http://s.io/", "http://example.com/de/")], "a string, b string")
    found = {r.page_id: (r.rule, r.verdict) for r in urls.url_verdicts(rows, redirects=redirects).collect()}
    assert found == {p[0]: p[3:] for p in pages}
    plan = urls.url_verdicts(rows)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("block", [vectors.BLOCK, 5])
def test_similar_vectors(spark, block):
    rng = np.random.default_rng(4)
    rows = []
    for _ in range(30):
        centre = rng.standard_normal(16)
        rows += [(centre + rng.standard_normal(16) * rng.choice([0.05, 0.2, 0.3])).tolist() for _ in range(rng.integers(1, 25))]
    rows += [*rows[:7], None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
    good = [r for r in table.collect() if r.vec_id < len(rows) - 6]
    unit = vectors.units([r.embedding for r in good])
    near = unit @ unit.T >= vectors.COSINE
    np.fill_diagonal(near, False)
    group = vectors.roots(len(good), *np.nonzero(near))
    want = {r.vec_id: (int(near[i].sum()), int(group[i])) for i, r in enumerate(good)}
    found = vectors.similar_vectors(table, block=block).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_links, r.component_id) == want.get(r.vec_id, (0, r.vec_id)) and r.kept == (r.vec_id == r.component_id)


def test_recall_far_beyond_the_window(spark):
    """Pairs at the linking angle among evenly spread vectors, in a table 2500 times the window."""
    rng = np.random.default_rng(6)
    x, y = (vectors.units(rng.standard_normal((10_000, 64))) for _ in range(2))
    y = vectors.units(y - (x * y).sum(axis=1, keepdims=True) * x)
    rows = np.r_[x, 0.901 * x + (1 - 0.901**2) ** 0.5 * y].astype(np.float32)
    table = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in vectors.similar_vectors(table, window=8).where("vec_id % 50 = 0").collect()}
    near = vectors.units(rows[::50]) @ vectors.units(rows).T >= vectors.COSINE
    assert near.sum() == 2 * len(found) == 800
    right = [found[50 * i].n_links == own.sum() - 1 and found[50 * i].component_id == own.argmax() for i, own in enumerate(near)]
    assert np.mean(right) >= 0.98


def test_windows_reach_over_task_borders(spark):
    rows = np.random.default_rng(7).standard_normal((60, 3))
    near = vectors.units(rows) @ vectors.units(rows).T >= vectors.COSINE
    table = spark.createDataFrame(list(enumerate(rows.tolist())), "first long, vector array<double>")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        links = vectors.window_links(table, range(1), 60).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    a, b = np.array(links).T
    assert (vectors.roots(60, a, b) == vectors.roots(60, *np.nonzero(near))).all()


def test_quality_on_held_out_rows(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(rng.choices(words, k=60)) if i % 3 else " ".join(w + "%%" for w in rng.choices(words, k=60)), int(i % 3 > 0)) for i in range(900)]
    docs = spark.createDataFrame([*[r[:2] for r in rows], (None, None), (1000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, quality int")
    found = factorisation.quality_scores(docs, labels).collect()
    held = [(r.predicted, rows[r.doc_id][2]) for r in found if r.held_out and r.doc_id != 1000]
    assert len(found) == 902 and len(held) > 100 and sum(a == b for a, b in held) > 0.95 * len(held)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in found)
    blank = factorisation.quality_scores(docs, labels.where(F.lit(False))).select("score").distinct().collect()
    assert [r.score for r in blank] == [0.5]
