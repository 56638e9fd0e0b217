"""SimHash near-duplicates: 64-bit fingerprints of word shingles. A table of their distances to reference
fingerprints discards most pairs before they are compared."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwforge.llm.common import connected_components, text_batches, written
from dwforge.llm.vectors import roots

SHINGLE = 3
BATCH_BYTES = 4 << 20

#: Any 64-bit values serve as references; these are hashes of 0, 1, 2 ...
REFERENCES = [xxhash.xxh64_intdigest(str(i)) for i in range(12)]

#: Fingerprints that differ in at most so many bits are linked.
MOST = 2
#: Larger groups of fingerprints are split before they are compared, and so many groups are compared at a time.
GROUP = 256
GROUPS = 1000


def fingerprint(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One fingerprint per text from the hashes of all texts' shingles, one text after another;
    a bit is set where more than half of the text's hashes have it."""
    result = np.zeros(len(counts), np.uint64)
    some = counts > 0
    if some.any():
        bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = np.r_[0, np.cumsum(counts[some])[:-1]]
        votes = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        result[some] = np.packbits(2 * votes > counts[some, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
    return result


def shingle_hashes(text: bytes, size: int) -> list[int]:
    """XXH64 (seed 42) of each run of ``size`` words, or of all words if there are fewer."""
    words = text.lower().split()  # on bytes, both touch ASCII only
    if not words:
        return []
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-1].tolist()]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a : b - 1], 42) for a, b in zip(starts, ends[min(size, len(words)) - 1 :].tolist())]


def simhash_fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) for every row of ``docs``. A text
    without words, null included, has fingerprint zero."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text", BATCH_BYTES):
            hashes = [shingle_hashes(t or b"", shingle) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            counts = np.fromiter(map(len, hashes), np.int64, len(hashes))
            flat = np.fromiter((h for x in hashes for h in x), np.uint64, int(counts.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(fingerprint(flat, counts).view(np.int64))], ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, bits long")


def near_pairs(bits: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs in ``bits`` that differ in at most MOST bits. Groups stand one after another
    and end at ``ends``; only pairs of one group count.

    The distances of two fingerprints to the same reference differ by no more than the two from each
    other. So a pair is discarded as soon as its distances to some reference are further apart, and
    only the others are compared bit by bit."""
    table = [np.bitwise_count(bits ^ np.uint64(r)).astype(np.int8) for r in REFERENCES]
    first = np.arange(len(bits))
    end = np.repeat(ends, np.diff(ends, prepend=0))
    a, b = [first[:0]], [first[:0]]
    for step in count(1):
        first = first[first + step < end[first]]
        if not len(first):
            return np.concatenate(a), np.concatenate(b)
        left = first
        for distance in table:
            left = left[np.abs(distance[left] - distance[left + step]) <= MOST]
        left = left[np.bitwise_count(bits[left] ^ bits[left + step]) <= MOST]
        a.append(left)
        b.append(left + step)


def signed(bits: int) -> int:
    return np.uint64(bits).astype(np.int64).item()


def pairs_of_segments(width: int) -> list[int]:
    """Masks that cover two of the segments of ``width`` bits."""
    segments = [((1 << width) - 1) << at for at in range(0, 64, width)]
    return [signed(a | b) for a, b in combinations(segments, 2)]


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` whose connected components are those of all pairs of the distinct ``bits``
    in ``prints`` that differ in at most MOST (two) bits.

    Two differing bits lie in at most two of four segments, so such fingerprints agree in the rest and
    meet in a group of those that do. A group of more than GROUP is split in the same way by
    segments of four bits, which leaves eight bits open and thus 256 fingerprints at most. Pairs are
    compared within these small groups, and only as many links leave a task as connect the same
    fingerprints."""
    def group(opened: Column) -> Column:
        return F.struct(opened.alias("open"), F.col("bits").bitwiseAND(F.bitwise_not(opened)).alias("rest")).alias("at")

    rows = prints.select("bits", F.explode(F.array(*map(F.lit, pairs_of_segments(16)))).alias("open")).select("bits", group(F.col("open")))
    sizes = rows.groupBy("at").agg(F.count("*").alias("size")).where("size > 1")
    rows = written(rows.join(sizes, "at"), "meetings")
    fine = F.filter(F.array(*map(F.lit, pairs_of_segments(4))), lambda m: m.bitwiseAND(F.bitwise_not(F.col("at.open"))) == 0)
    split = rows.where(F.col("size") > GROUP).select("bits", F.explode(fine).alias("open")).select("bits", group(F.col("open")))
    groups = rows.where(F.col("size") <= GROUP).select("bits", "at").union(split).groupBy("at").agg(
        F.collect_set("bits").alias("all")).where("size(all) > 1").select("all")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, GROUPS):
                every = batch.column("all").slice(start, GROUPS)
                bits = every.flatten().to_numpy()
                root = roots(len(bits), *near_pairs(bits.view(np.uint64), np.cumsum(every.value_lengths().to_numpy())))
                moved = np.flatnonzero(root != np.arange(len(bits)))
                yield pa.RecordBatch.from_arrays([pa.array(bits[root[moved]]), pa.array(bits[moved])], ["a", "b"])

    return groups.mapInArrow(compare, "a long, b long").distinct()


def simhash_groups(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    Texts whose fingerprints differ in at most two bits are linked; ``component_id`` is the
    smallest id reachable over links, the row's own included. Equal fingerprints are handled as
    one, so copies cost nothing. Texts without words share fingerprint zero and are linked like
    any others. Repeated rows get a row each; a null id is carried along and never chosen as
    component while the group has another id. Other columns of ``docs`` are ignored."""
    prints = written(simhash_fingerprints(docs, shingle), "fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first"))
    groups = connected_components(fingerprint_links(distinct))
    joined = distinct.join(groups, distinct["bits"] == groups["node"], "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("component"))
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    named = joined.join(smallest, "component").select("bits", "component_id")
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with exactly one row of each near-duplicate group, one with the smallest id. A null id
    comes last. Rows are numbered, so that repeated ones can be told apart."""
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("_row").alias("row"))
    groups = simhash_groups(rows.select(own.alias("doc_id"), "text"))
    kept = groups.where("doc_id.row = component_id.row").select(F.col("doc_id.row").alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)
