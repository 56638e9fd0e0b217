"""Periodic runs of words against a brute-force search."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from dwforge.llm.periodic import periodic_runs, runs, text_runs


def all_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    """Every maximal stretch of each period, if no smaller period fits it."""
    found = []
    for p in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - p + 1):
            same = i + p < len(words) and words[i] == words[i + p]
            if same and start is None:
                start = i
            elif not same and start is not None:
                run = words[start:i + p]
                if len(run) >= max(least, 2 * p) and not any(run[:-q] == run[q:] for q in range(1, p)):
                    found.append((start, len(run), p))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_match_brute_force(least):
    draw = random.Random(least)
    total = 0
    for case in range(600):
        kinds, words = draw.randint(1, 4), []
        while len(words) < draw.randint(0, 50):
            part = [draw.randrange(kinds) for _ in range(draw.randint(1, 7))]
            words += part * (draw.randint(1, 6) if case % 2 else 1)
        want = all_runs(words, least)
        assert list(zip(*(x.tolist() for x in runs(np.array(words, np.int64), least)))) == want
        total += len(want)
    assert total > 100


def test_texts_keep_the_first_period_of_each_run(spark):
    rows = [(1, "so it goes " * 5 + "and on"), (2, None), (3, ""), (None, "la\t" * 12), (1, "so it goes " * 5 + "and on"), (4, " \n "),
            (5, "la " * 11), (6, "la " * 11)]  # no run spans two texts
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as runs", "'x' as collapsed")
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()), key=str)
    assert got == sorted([(1, [(0, 15, 3)], "so it goes and on"), (1, [(0, 15, 3)], "so it goes and on"), (2, [], ""), (3, [], ""), (4, [], ""),
                          (5, [], " ".join(["la"] * 11)), (6, [], " ".join(["la"] * 11)), (None, [(0, 12, 1)], "la")], key=str)
    assert periodic_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text,found,left", [("a " * 1_000_000, 1, 1), ("to be or " * 300_000, 1, 8), ("x" * 3_000_000, 0, 3_000_000)])
def test_long_repetitive_texts(text, found, left):
    listed, collapsed = text_runs(pa.array([text]))
    assert (len(listed[0]), len(collapsed[0].as_py())) == (found, left)
