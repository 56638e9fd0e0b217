"""Global ordered scans against brute force on generated rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from dwforge.operators.ordered import dense_number, running


def _rows(n=500, seed=7):
    rnd = random.Random(seed)
    return [(i, rnd.choice([None, rnd.randint(-50, 50)])) for i in rnd.sample(range(10 * n), n)]


def test_dense_number_matches_sorting(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "K bigint, V bigint").repartition(5)
    got = {r.K: r.N for r in dense_number(df, [F.col("K").asc()], "N", start=10, partitions=4).collect()}
    want = {k: 10 + i for i, (k, _) in enumerate(sorted(rows))}
    assert got == want


def test_running_sum_and_max(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "K bigint, V bigint").repartition(3)
    order = sorted(rows)
    s = {r.K: r.S for r in running(df, [F.col("K").asc()], "V", "S", partitions=6).collect()}
    m = {r.K: r.M for r in running(df, [F.col("K").asc()], "V", "M", how="max", include_current=False, partitions=2).collect()}
    acc, best = None, None
    for k, v in order:
        if v is not None:
            acc = v if acc is None else acc + v
        assert s[k] == acc
        assert m[k] == best
        if v is not None:
            best = v if best is None else max(best, v)
