"""Quality rules on repetition: word counts, repeated lines, and repeats found with suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwforge.llm.common import text_batches

BATCH_BYTES = 4 << 20
BLANKS = " \t\n\x0b\x0c\r"

#: Only repeats of at least MIN_REPEAT words count against a text, so that a heading or a sentence
#: said twice doesn't. It is rejected if they cover more than MOST_COVERED of its words, or if one
#: is longer than LONGEST_REPEAT of them.
MIN_REPEAT = 20
MOST_COVERED = 0.3
LONGEST_REPEAT = 0.2


def repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """For each position, how many symbols from there on also occur, in the same order, from some
    other position on (0 to 2 may come out as 0).

    Builds the suffix array by prefix doubling, sorting again only suffixes that still tie, and
    keeps the ranks of every step. In suffix order, the longest common prefix with the two
    neighbours is the depth of the innermost interval that holds a suffix, i.e. the longest
    repeat that starts there."""
    n = len(symbols)
    longest = np.zeros(n, np.int64)
    if n < 2:
        return longest
    order = np.argsort(symbols, kind="stable")
    ordered = symbols[order]
    new = np.r_[True, ordered[1:] != ordered[:-1]]
    first = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank = np.zeros(n + 1, np.int64)
    rank[order] = first
    rank[n] = -1
    steps = [rank.copy()]
    tied = order[~(new & np.r_[new[1:], True])]
    width = 1
    while len(tied):
        key = rank[tied] * (n + 2) + rank[np.minimum(tied + width, n)] + 1
        by = np.argsort(key, kind="stable")
        tied, key = tied[by], key[by]
        old = rank[tied]
        at = np.arange(len(tied))
        group = np.maximum.accumulate(np.where(np.r_[True, old[1:] != old[:-1]], at, 0))
        new = np.r_[True, key[1:] != key[:-1]]
        rank[tied] = old + np.maximum.accumulate(np.where(new, at, 0)) - group
        steps.append(rank.copy())
        tied = tied[~(new & np.r_[new[1:], True])]
        width *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank[:n]] = np.arange(n)
    a, b = suffixes[:-1], suffixes[1:]
    if len(steps) > 1:  # shorter common prefixes than two symbols are of no use here
        near = steps[1][a] == steps[1][b]
        a, b = a[near], b[near]
    common = np.zeros(len(a), np.int64)
    for k in range(len(steps) - 1, -1, -1):
        x, y = np.minimum(a + common, n), np.minimum(b + common, n)
        common += (steps[k][x] == steps[k][y]) * (1 << k)
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Which positions lie in a repeat of at least ``least`` symbols."""
    starts = np.flatnonzero(longest >= least)
    change = np.bincount(starts, minlength=len(longest) + 1) - np.bincount(starts + longest[starts], minlength=len(longest) + 1)
    return np.cumsum(change[:-1]) > 0


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of every text (none null)."""
    n = len(texts)
    words = pc.ascii_split_whitespace(texts)
    of = pc.list_parent_indices(words).to_numpy()
    words = words.flatten()
    real = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    of, words = of[real], words.filter(pa.array(real))
    codes = words.dictionary_encode().indices.to_numpy() if len(words) else np.zeros(0, np.int64)
    longest = repeat_lengths(of * (int(codes.max(initial=0)) + 1) + codes)

    def total(of_words: np.ndarray) -> np.ndarray:
        return np.bincount(of, of_words, n).astype(np.int64)

    top = np.zeros(n, np.int64)
    np.maximum.at(top, of, longest)
    lines = [[x for x in t.split("\n") if x.strip(BLANKS)] for t in texts.to_pylist()]
    return {
        "n_words": np.bincount(of, minlength=n),
        "word_chars": total(pc.utf8_length(words).to_numpy()),
        "n_symbols": pc.count_substring_regex(texts, r"[#*$%&|<>]").to_numpy().astype(np.int64),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": total(covered(longest, 3)),
        "n_long_repeat_words": total(covered(longest, MIN_REPEAT)),
        "longest_repeat": np.where(top >= 3, top, 0),
    }


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_long_repeat_words", "longest_repeat")


def verdict(counts: dict) -> tuple:
    """``base_failed`` and ``kept`` from a text's counts, given as columns or as arrays."""
    words, longest = counts["n_words"], counts["longest_repeat"]
    failed = (words < 50) | (100 * counts["n_repeat_words"] > 50 * words)
    repeats = (counts["n_long_repeat_words"] <= MOST_COVERED * words) & ((longest < MIN_REPEAT) | (longest <= LONGEST_REPEAT * words))
    return failed, ~failed & repeats


def repetition_verdicts(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its counts and whether it is kept.

    Words are runs of characters other than ASCII blanks. ``base_failed``: fewer than 50 words,
    or over half of them in three-word windows that occur twice or more. ``kept`` also needs the
    maximal repeats of the text to stay within MOST_COVERED and LONGEST_REPEAT. A null text has no
    words and fails, as does an empty one; repeated rows get a row each, a null id is carried
    along, other columns of ``docs`` are ignored."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text", BATCH_BYTES):
            counts = text_counts(pc.fill_null(batch.column("text").cast(pa.string()), ""))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(counts[c], pa.int64()) for c in COUNTS)], ["doc_id", *COUNTS])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {id_type}, " + ", ".join(f"{c} long" for c in COUNTS))
    failed, kept = verdict({c: F.col(c) for c in COUNTS})
    return counted.withColumn("base_failed", failed).withColumn("kept", kept)


def without_repetitive(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text ``repetition_verdicts`` rejects. Each row is judged by its
    own text, whatever its id."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text", BATCH_BYTES):
            counts = text_counts(pc.fill_null(batch.column("text").cast(pa.string()), ""))
            yield batch.filter(pa.array(verdict(counts)[1]))

    return docs.mapInArrow(keep, docs.schema)
