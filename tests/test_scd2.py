"""Versioned dimensions: every kind of change, incremental apply, repeatable surrogate keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dwforge.operators.lookup import lookup_as_of, lookup_as_of_in_order
from dwforge.operators.scd2 import apply_extract, build_versions, number_versions

D1, D2, D3 = dt.date(2022, 1, 1), dt.date(2023, 7, 1), dt.date(2025, 1, 1)
OPEN = dt.date(1900, 1, 1)

# key, date, city, flag: 1 unchanged; 2 changes city at D2; 3 NULL city becomes a value at D3;
# 4 is new at D2; 5 vanishes at D2; 6 vanishes at D2 and returns at D3 unchanged; 7 changes back and forth
STATES = [
    (1, D1, "A", "1"), (1, D2, "A", "1"), (1, D3, "A", "1"),
    (2, D1, "B", "1"), (2, D2, "B2", "1"), (2, D3, "B2", "1"),
    (3, D1, None, "0"), (3, D2, None, "0"), (3, D3, "C", "0"),
    (4, D2, "D", "1"), (4, D3, "D", "1"),
    (5, D1, "E", "1"),
    (6, D1, "F", "1"), (6, D3, "F", "1"),
    (7, D1, "G", "1"), (7, D2, "G", None), (7, D3, "G", "1"),
]


def _states(spark):
    return spark.createDataFrame(STATES, "K bigint, D date, CITY string, FLAG string")


def _versions(spark, states=None):
    return build_versions(states if states is not None else _states(spark), "K", "D", ["CITY", "FLAG"])


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_versions(spark):
    got = _sorted(tuple(r) for r in _versions(spark).select("K", "CITY", "FLAG", "VALID_FROM", "VALID_TILL").collect())
    want = [
        (1, "A", "1", OPEN, None),
        (2, "B", "1", OPEN, D2), (2, "B2", "1", D2, None),
        (3, None, "0", OPEN, D3), (3, "C", "0", D3, None),
        (4, "D", "1", D2, None),
        (5, "E", "1", OPEN, D2),
        (6, "F", "1", OPEN, D2), (6, "F", "1", D3, None),
        (7, "G", "1", OPEN, D2), (7, "G", None, D2, D3), (7, "G", "1", D3, None),
    ]
    assert got == _sorted(want)


def test_versions_never_overlap(spark):
    v = _versions(spark).collect()
    by_key = {}
    for r in v:
        by_key.setdefault(r.K, []).append((r.VALID_FROM, r.VALID_TILL))
    for spans in by_key.values():
        spans.sort()
        assert sum(1 for _, till in spans if till is None) <= 1
        for (f1, t1), (f2, _) in zip(spans, spans[1:]):
            assert t1 is not None and t1 <= f2


def test_surrogate_keys_repeatable_and_dense(spark):
    base = _states(spark)
    a = number_versions(_versions(spark, base.repartition(1)), "K", "SK").select("K", "VALID_FROM", "SK")
    b = number_versions(_versions(spark, base.repartition(7)), "K", "SK", partitions=3).select("K", "VALID_FROM", "SK")
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    keys = sorted(r[2] for r in rows_a)
    assert keys == list(range(1, len(keys) + 1))
    first = [r for r in rows_a if r[1] == OPEN]
    assert sorted(r[2] for r in first) == list(range(1, len(first) + 1))
    assert [r[0] for r in sorted(first, key=lambda r: r[2])] == sorted(r[0] for r in first)


def test_apply_extract_equals_full_build(spark):
    states = _states(spark)
    full = number_versions(_versions(spark, states), "K", "SK")
    before = number_versions(_versions(spark, states.where(F.col("D") < F.lit(D3))), "K", "SK").select(
        "K", "SK", "CITY", "FLAG", "VALID_FROM", "VALID_TILL")
    extract = states.where(F.col("D") == F.lit(D3)).drop("D")
    applied = apply_extract(before, extract, "K", "SK", ["CITY", "FLAG"], [], D3)
    cols = ["K", "SK", "CITY", "FLAG", "VALID_FROM", "VALID_TILL"]
    assert _sorted(tuple(r) for r in applied.select(*cols).collect()) == _sorted(tuple(r) for r in full.select(*cols).collect())
    kept = {(r.K, r.VALID_FROM): r.SK for r in before.collect()}
    after = {(r.K, r.VALID_FROM): r.SK for r in applied.collect()}
    assert all(after[k] == sk for k, sk in kept.items())


def test_lookup_on_change_day_and_unknown(spark):
    versions = number_versions(_versions(spark), "K", "SK")
    facts = spark.createDataFrame([(1, 2, D2), (2, 2, dt.date(2023, 6, 30)), (3, 99, D2), (4, None, D2), (5, 2, None)],
                                  "ID bigint, K bigint, D date")
    got = {r.ID: r.SK for r in lookup_as_of(facts, "K", "D", versions, "K", "SK").collect()}
    sk = {(r.K, r.VALID_FROM): r.SK for r in versions.collect()}
    assert got[1] == sk[(2, D2)]
    assert got[2] == sk[(2, OPEN)]
    assert got[3] == got[4] == got[5] == -1
    assert lookup_as_of(facts, "K", "D", versions, "K", "SK").count() == facts.count()


def test_lookup_in_order_finds_the_same_among_many_versions(spark):
    day = lambda n: F.date_add(F.lit(OPEN), n)
    # entity 1 has 10,000 versions of three days with a gap after every tenth; 2 has one, 3 none
    many = spark.range(10_000).select(F.lit(1).cast("long").alias("K"), (F.col("id") + 1).alias("SK"), day((F.col("id") * 3).cast("int")).alias("VALID_FROM"),
                                      day((F.col("id") * 3 + F.when(F.col("id") % 10 == 9, 2).otherwise(3)).cast("int")).alias("VALID_TILL"))
    versions = many.union(spark.createDataFrame([(2, 20_000, D2, None)], "K bigint, SK bigint, VALID_FROM date, VALID_TILL date"))
    facts = spark.range(40_000).select(F.col("id").alias("ID"), F.when(F.col("id") % 50 != 0, 1 + F.col("id") % 50 % 4 % 3).alias("K"),
                                       F.when(F.col("id") % 77 != 0, day((F.col("id") % 31_000 - 500).cast("int"))).alias("D"))
    # the plain join would compare hundreds of millions of pairs, so the expected keys are calculated
    number = F.datediff("D", F.lit(OPEN))
    at = F.floor(number / 3)
    want = F.when((F.col("K") == 1) & number.between(0, 29_999) & ~((at % 10 == 9) & (number % 3 == 2)), at + 1).when((F.col("K") == 2) & (F.col("D") >= F.lit(D2)), 20_000).otherwise(-1)
    found = lookup_as_of_in_order(facts, "K", "D", versions, "K", "SK")
    assert found.columns == ["ID", "K", "D", "SK"] and found.count() == 40_000
    assert found.where(F.col("SK") != want).count() == 0
    few = facts.where("ID < 300")
    assert _sorted(map(tuple, lookup_as_of_in_order(few, "K", "D", versions, "K", "SK").collect())) == _sorted(
        map(tuple, lookup_as_of(few, "K", "D", versions, "K", "SK").collect()))
