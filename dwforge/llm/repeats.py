"""Exact repeated passages: every byte of a long string that occurs twice in the corpus.

The corpus is parsed into phrases at positions that a rolling hash of the text itself triggers, so
equal passages are parsed alike wherever they stand. This leaves a dictionary of distinct phrases and
the parse, which tells where each one stands. Neighbouring phrases overlap by all but one byte of a
string, so every string lies whole in one phrase. The suffix order of the dictionary, sorted as deep as
a string is long, is therefore that of the corpus, and the parse adds how often each phrase occurs.
Strings with the same trigger are ordered in the same task; no two others can be equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwforge.llm.common import Steps, text_batches, written

#: Strings of LENGTH bytes count as repeated; triggers look at GRAM bytes, and each string holds one.
LENGTH = 200
GRAM = 64
BATCH_BYTES = 2 << 20
#: So many distinct phrases of one trigger are compared in one task; more are split over tasks.
GROUP = 4096

BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)


def text_key() -> tuple[Column, Column]:
    """A text's identity: two 64-bit hashes. Each argument's hash seeds the next one's, so the number
    has to come first for the text to be hashed with another seed."""
    return F.xxhash64("text").alias("k1"), F.xxhash64(F.lit(1), "text").alias("k2")


@cache
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse, modulo 2**64."""
    up, down = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each position on, the same wherever they stand."""
    n = len(data)
    up, down = powers(1 << (n - 1).bit_length())
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:n], out=total[1:])
    h = (total[GRAM:] - total[:-GRAM]) * down[: n - GRAM + 1]
    h ^= h >> np.uint64(32)
    h *= MIX
    h ^= h >> np.uint64(29)
    return h


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def phrases(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Parses texts that lie one after another in ``data`` and end at ``ends``.

    Strings of LENGTH bytes that start one after another and have the same smallest gram hash form a
    phrase. Returns each phrase's first start, number of starts, that hash (its trigger), and
    whether the trigger occurs twice within a string's reach, so that the phrase may repeat itself."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none.astype(np.uint64), none.astype(bool)
    hashes = gram_hashes(data)
    width = LENGTH - GRAM + 1
    lowest = window_minima(hashes, width)
    n = len(lowest)
    starts = np.r_[0, ends[:-1]]
    inside = np.zeros(n + 1, np.int64)
    fits = ends - starts >= LENGTH
    np.add.at(inside, starts[fits], 1)
    np.add.at(inside, ends[fits] - LENGTH + 1, -1)
    inside = np.cumsum(inside[:-1]) > 0
    new = np.r_[True, lowest[1:] != lowest[:-1]]
    new[starts[fits]] = True
    first = np.flatnonzero(new & inside)
    stop = np.flatnonzero(inside & np.r_[new[1:] | ~inside[1:], True]) + 1
    own = np.flatnonzero((hashes[:n] == lowest) & inside)
    twice, trigger = np.zeros(len(own), bool), hashes[own]
    for step in range(1, width + 1):  # one distance after the other: a text may trigger at every position
        near = np.searchsorted(own, len(hashes) - step)
        twice[:near] |= hashes[own[:near] + step] == trigger[:near]
    twice = own[twice]
    again = np.zeros(len(first), bool)
    again[np.searchsorted(first, twice, "right") - 1] = True
    return first, stop - first, lowest[first], again


def parse(docs: DataFrame) -> DataFrame:
    """The phrases of every text: its key, start and number of starts, trigger, a hash of all bytes
    the phrase's strings cover, and ``again``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text", BATCH_BYTES):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            data = b"".join(texts)
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            ends = np.cumsum(sizes)
            first, count, trigger, again = phrases(np.frombuffer(data, np.uint8), ends)
            of = np.searchsorted(ends, first, "right")
            digest = xxhash.xxh3_64_intdigest
            whole = [digest(data[a:b]) for a, b in zip(first.tolist(), (first + count + LENGTH - 1).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("k1").take(pa.array(of)), batch.column("k2").take(pa.array(of)),
                 pa.array(first - (ends - sizes)[of], pa.int32()), pa.array(count, pa.int32()),
                 pa.array(trigger.view(np.int64)), pa.array(np.array(whole, np.uint64).view(np.int64)), pa.array(again)],
                ["k1", "k2", "start", "n", "trigger", "whole", "again"])

    return docs.where(F.octet_length("text") >= LENGTH).select(*text_key(), "text").mapInArrow(
        run, "k1 long, k2 long, start int, n int, trigger long, whole long, again boolean")


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """The place of every string of ``length`` bytes (8 at least) in the suffix order of ``data``, which
    is sorted no deeper than that; equal strings share their place. Doubles sorted prefixes."""
    rank = np.zeros(len(data) - 7, np.uint64)
    for i in range(8):
        rank = rank << np.uint64(8) | data[i : len(data) - 7 + i]
    rank, size = np.unique(rank, return_inverse=True)[1], 8
    while size < length:
        step = min(size, length - size)
        rank = np.unique(rank[:-step] * len(data) + rank[step:], return_inverse=True)[1]
        size += step
    return rank


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows, sorted by trigger and part, in tables of about BATCH_BYTES that split no such group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        table = pa.Table.from_batches(held)
        if table.nbytes > BATCH_BYTES:
            trigger, part = table.column("trigger").to_numpy(), table.column("part").to_numpy()
            new = np.flatnonzero((trigger[1:] != trigger[:-1]) | (part[1:] != part[:-1])) + 1
            if len(new):
                yield table.slice(0, new[-1])
                held = table.slice(new[-1]).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def shared_strings(phrases: pa.Table) -> pa.RecordBatch:
    """Finds the strings of LENGTH bytes that phrases of the dictionary share, as neighbours in their
    suffix order. Returns the spans of bytes found repeated; of a trigger that is split over several
    parts also the digest of each distinct string, with one place, as other parts may hold it too."""
    texts = phrases.column("bytes").to_pylist()
    whole = b"".join(texts)
    rank = suffix_ranks(np.frombuffer(whole, np.uint8), LENGTH)
    k1, k2, start, n, parts = (phrases.column(c).to_numpy() for c in ("k1", "k2", "start", "n", "parts"))
    of = np.repeat(np.arange(len(n)), n)
    inner = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
    at = np.repeat(np.cumsum([0, *map(len, texts[:-1])]), n) + inner
    rank = rank[at]

    found = np.flatnonzero((np.bincount(rank)[rank] > 1) & phrases.column("alone").to_numpy()[of])
    edge = (np.diff(found) > 1) | (np.diff(of[found]) > 0)
    first, last = found[np.r_[True, edge][: len(found)]], found[np.r_[edge, True][: len(found)]]
    split = np.flatnonzero(parts[of] > 1)
    split = split[np.unique(rank[split], return_index=True)[1]]
    digests = [xxhash.xxh3_128_digest(whole[i : i + LENGTH]) for i in at[split].tolist()]

    first, last = np.r_[first, split], np.r_[last, split]
    row = of[first]
    return pa.RecordBatch.from_arrays(
        [pa.array(k1[row]), pa.array(k2[row]), pa.array(start[row] + inner[first], pa.int32()),
         pa.array(start[row] + inner[last] + LENGTH, pa.int32()), pa.array([None] * (len(row) - len(split)) + digests, pa.binary())],
        ["k1", "k2", "start", "stop", "digest"])


def repeated_spans(docs: DataFrame, group: int = GROUP) -> DataFrame:
    """``k1``, ``k2`` (a text's key) and ``spans``: the byte ranges of that text covered by strings
    of LENGTH bytes that also start elsewhere in ``docs``. Ranges may overlap."""
    all_phrases, steps = Steps(docs.sparkSession), Steps(docs.sparkSession)
    parsed = written(parse(docs), "phrases", all_phrases)
    met = parsed.groupBy("trigger").agg(F.count("*").alias("c"), F.max("again").alias("again")).where("c > 1 or again")
    parsed = written(parsed.join(met, "trigger", "left_semi"), "phrases", steps)
    all_phrases.remove()

    # the dictionary: distinct phrases, each with one place where it stands
    dictionary = written(
        parsed.groupBy("trigger", "whole").agg(
            F.count("*").alias("c"), F.max("again").alias("again"), F.min(F.struct("k1", "k2", "start", "n")).alias("at")),
        "dictionary", steps)
    copies = parsed.join(dictionary.where("c > 1"), ["trigger", "whole"], "left_semi").select(
        "k1", "k2", "start", (F.col("start") + F.col("n") + LENGTH - 1).alias("stop"))

    # phrases that share a trigger but differ may still share strings
    shared = dictionary.groupBy("trigger").agg(F.count("*").alias("phrases"), F.max("again").alias("again")).where(
        "phrases > 1 or again").select("trigger", F.ceil(F.col("phrases") / group).alias("parts"))
    edges = dictionary.join(shared, "trigger").select(
        "at.*", "trigger", "parts", F.expr("pmod(whole, parts)").alias("part"), (F.col("c") == 1).alias("alone"))
    wanted = edges.groupBy("k1", "k2").agg(F.collect_list(F.struct("start", "n", "trigger", "parts", "part", "alone")).alias("edges"))
    texts = docs.where(F.octet_length("text") >= LENGTH).select(*text_key(), F.col("text").cast("binary").alias("bytes"))
    texts = texts.join(wanted, ["k1", "k2"]).select("k1", "k2", "bytes", F.explode("edges").alias("edge")).select(
        "k1", "k2", "edge.*", F.expr(f"substring(bytes, edge.start + 1, edge.n + {LENGTH - 1})").alias("bytes"))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(shared_strings, whole_groups(b for b in batches if b.num_rows))

    order = ["trigger", "parts", "part"]
    settled = written(
        texts.distinct().repartition(*order).sortWithinPartitions(*order).mapInArrow(
            settle, "k1 long, k2 long, start int, stop int, digest binary"), "spans", steps)
    unsettled = settled.where("digest is not null")
    elsewhere = unsettled.groupBy("digest").agg(F.count("*").alias("c")).where("c > 1")
    columns = ["k1", "k2", "start", "stop"]
    spans = copies.union(settled.where("digest is null").select(columns)).union(
        unsettled.join(elsewhere, "digest", "left_semi").select(columns))
    found = written(spans.groupBy("k1", "k2").agg(F.collect_set(F.struct("start", "stop")).alias("spans")), "spans")
    steps.remove()
    return found


def cut(text: bytes, spans: list[dict]) -> tuple[list[bytes], int, int]:
    """What is left of ``text`` in pieces, the number of bytes removed and of removed runs."""
    kept, done, removed, count = [], 0, 0, 0
    for a, b in sorted((s["start"], s["stop"]) for s in spans):
        if a > done or not count:
            kept.append(text[done:a])
            count += 1
            removed += b - a
        else:
            removed += max(0, b - done)
        done = max(done, b)
    return [*kept, text[done:]], removed, count


def with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``_spans`` of repeated spans, null where there are none."""
    spans = repeated_spans(docs).select(F.col("k1").alias("_k1"), F.col("k2").alias("_k2"), F.col("spans").alias("_spans"))
    k1, k2 = text_key()
    return docs.join(spans, (k1 == F.col("_k1")) & (k2 == F.col("_k2")), "left").drop("_k1", "_k2")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its UTF-8 bytes, how many of them lie in
    strings of LENGTH bytes that also start anywhere else, in how many runs, and the SHA-256 of the
    rest. All copies of a passage are covered, overlapping ones too; repeated rows are copies of each
    other. A null text is empty, a null id is carried along, other columns are ignored."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text", BATCH_BYTES):
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            found = [cut(t, s or []) for t, s in zip(texts, batch.column("_spans").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array([f[1] for f in found], pa.int64()),
                 pa.array([f[2] for f in found], pa.int64()),
                 pa.array([hashlib.sha256(b"".join(f[0])).hexdigest() for f in found], pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return with_spans(docs.select("doc_id", "text")).mapInArrow(
        measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with all repeated passages cut from ``text``; a character cut in half is dropped. A
    text may become empty, but its row stays, and a null text stays null."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text", BATCH_BYTES):
            texts = [t if t is None or not s else b"".join(cut(t.encode(), s)[0]).decode(errors="ignore")
                     for t, s in zip(batch.column("text").to_pylist(), batch.column("_spans").to_pylist())]
            at = batch.schema.get_field_index("text")
            rest = [i for i, name in enumerate(batch.schema.names) if name != "_spans"]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type)).select(rest)

    return with_spans(docs).mapInArrow(remove, docs.schema)
