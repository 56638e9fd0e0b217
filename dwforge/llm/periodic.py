"""Periodic runs of words: stretches of a text that repeat one short sequence over and over.

Runs are found by uniting suffixes in the order of their common prefixes. Suffixes that share at
least a given number of words form a class; lowering that number unites classes, as Kruskal's
algorithm adds edges. Each class keeps its positions in order. When two positions become
neighbours in a class and lie no further apart than the prefix they share, the text repeats
itself at that distance: they seed a run.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dwforge.llm.common import text_batches

BATCH_BYTES = 4 << 20

#: A run has at least this many words, and at least two periods.
LEAST_WORDS = 12

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def shared_prefixes(symbols: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(order, at, common)``: suffixes in lexical order, and for each place ``at`` in it where the
    suffixes ``order[at]`` and ``order[at + 1]`` share ``least`` symbols or more, how many.

    Prefix doubling; only suffixes that still tie are sorted again, so a text without long repeats
    costs a few sorts. The ranks of all widths are kept and give the common prefixes."""
    n = len(symbols)
    rank = np.full(n + 1, -1, np.int32)
    order = np.argsort(symbols, kind="stable")
    ordered = symbols[order]
    new = np.r_[True, ordered[1:] != ordered[:-1]][:n]
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    ranks, tied, width = [rank.copy()], order[~(new & np.r_[new[1:], True][:n])], 1
    while len(tied):
        key = rank[tied].astype(np.int64) * (n + 2) + rank[np.minimum(tied + width, n)] + 1
        by = np.argsort(key, kind="stable")
        tied, key = tied[by], key[by]
        old, at = rank[tied], np.arange(len(tied))
        group = np.maximum.accumulate(np.where(np.r_[True, old[1:] != old[:-1]], at, 0))
        new = np.r_[True, key[1:] != key[:-1]]
        rank[tied] = old + np.maximum.accumulate(np.where(new, at, 0)) - group
        ranks.append(rank.copy())
        tied = tied[~(new & np.r_[new[1:], True])]
        width *= 2
    order[rank[:n]] = np.arange(n)
    sure = min(least.bit_length() - 1, len(ranks) - 1)  # sharing `least` symbols means the same rank at this width
    at = np.flatnonzero(ranks[sure][order[:-1]] == ranks[sure][order[1:]])
    a, b = order[at], order[at + 1]
    common = np.zeros(len(at), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        same = ranks[k][np.minimum(a + common, n)] == ranks[k][np.minimum(b + common, n)]
        common += same * (1 << k)
    return order, at[common >= least], common[common >= least]


def seeds(order: np.ndarray, at: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Rows ``(i, j, shared)``: positions ``i < j`` that are neighbours in their class when it forms,
    share ``shared`` symbols and lie no further apart than that."""
    slots = np.union1d(at, at + 1)  # suffixes that share enough with a neighbour
    position = order[slots].tolist()
    parent = array("l", range(len(slots)))
    members: dict[int, list[int]] = {}  # of classes with two positions or more, by root
    found: list[tuple[int, int, int]] = []

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    by = np.argsort(-common, kind="stable")
    for slot, shared in zip(np.searchsorted(slots, at[by]).tolist(), common[by].tolist()):
        x, y = root(slot), root(slot + 1)
        few, many = members.pop(x, None) or [position[x]], members.pop(y, None) or [position[y]]
        if len(few) > len(many):
            few, many, x, y = many, few, y, x
        parent[x] = y
        place, last = 0, len(few) - 1
        for k, i in enumerate(few):
            place = bisect_left(many, i, place)
            if place and i - many[place - 1] <= shared and (not k or few[k - 1] < many[place - 1]):
                found.append((many[place - 1], i, shared))
            if place < len(many) and many[place] - i <= shared and (k == last or many[place] < few[k + 1]):
                found.append((i, many[place], shared))
        if last < 32:
            for i in few:
                many.insert(bisect_left(many, i), i)
        else:
            many += few
            many.sort()
        members[y] = many
    return np.array(found, np.int64).reshape(-1, 3)


def runs(symbols: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, length, period)`` of every maximal run in ``symbols``, by start, then period. The
    period is the run's smallest one.

    A run of length n and period p starts at two positions p apart that share n - p symbols. No
    position between them shares as many, or the period would be smaller, so they are neighbours
    when their class forms. Seeds that could start one symbol earlier belong to the same run."""
    order, at, common = shared_prefixes(symbols, (least + 1) // 2) if len(symbols) > 1 else (np.zeros(0, np.int64),) * 3
    i, j, shared = seeds(order, at, common).T
    first = ((i == 0) | (symbols[i - 1] != symbols[j - 1])) & (j - i + shared >= least)
    i, j, shared = i[first], j[first], shared[first]
    by = np.lexsort((j - i, i))
    return i[by], (j - i + shared)[by], (j - i)[by]


def text_runs(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text (none null), and its words without the repetitions."""
    n = len(texts)
    words = pc.ascii_split_whitespace(texts)
    of = pc.list_parent_indices(words).to_numpy()
    words = words.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    of, words = of[real.to_numpy(zero_copy_only=False)], words.filter(real)
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    start, length, period = runs(of * (int(codes.max(initial=0)) + 1) + codes)  # no match crosses texts
    repeated = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeated, start + period, 1)
    np.add.at(repeated, start + length, -1)
    kept = np.cumsum(repeated[:-1]) == 0

    def lists(rows_of: np.ndarray, values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows_of, np.arange(n + 1)), pa.int32()), values)

    text = of[start]
    begins = np.searchsorted(of, np.arange(n))
    found = pa.StructArray.from_arrays([pa.array(start - begins[text]), pa.array(length), pa.array(period)], fields=list(RUNS.value_type))
    return lists(text, found), pc.binary_join(lists(of[kept], words.filter(pa.array(kept))), " ")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its ``runs`` (``start``, ``length`` and
    ``period`` in words, by start, then period) and ``collapsed``, its words joined by blanks, each
    run cut down to its first period.

    Words are what stands between ASCII blanks. A run is a stretch of LEAST_WORDS words or more in
    which words one period apart are equal, at least two periods long, and which no neighbouring
    word extends. Runs may overlap; a word goes if any run repeats it. Null and empty texts have no
    runs and collapse to an empty text. Repeated rows get a row each, a null id is carried along,
    other columns are ignored."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text", BATCH_BYTES):
            found, collapsed = text_runs(pc.fill_null(batch.column("text").cast(pa.string()), ""))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found, collapsed], ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
              "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
