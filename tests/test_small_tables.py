"""Operators for tables that the extracts do not carry, on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from dwforge.operators.scd2 import build_versions, number_versions
from dwforge.plans.dimensions import pivot_age_bands
from dwforge.plans.facts import fact_satisfaction, fact_training


def test_pivot_age_bands(spark):
    groups = spark.createDataFrame([(0, 20, 0), (1, 30, 21), (2, 40, 31), (3, 50, 41), (4, 60, 51), (5, 70, 61)],
                                   "AGE_GROUP_CODE bigint, UPPER_AGE bigint, LOWER_AGE bigint")
    demo = spark.createDataFrame([(10, 0, 5), (10, 5, 30), (20, 2, 15), (30, 9, 50)],
                                 "CUSTOMER_CODEMR bigint, AGE_GROUP_CODE bigint, SALES_PERCENT bigint")
    got = {r.CUSTOMER_CODEMR: r.asDict() for r in pivot_age_bands(demo, groups).collect()}
    assert got[10]["AGE0_20"] == 5 and got[10]["AGE61_70"] == 30 and got[10]["AGE21_30"] is None
    assert got[20]["AGE31_40"] == 15
    assert all(v is None for k, v in got[30].items() if k != "CUSTOMER_CODEMR")


def _rep_dim(spark):
    states = spark.createDataFrame([(1, dt.date(2022, 1, 1), "A"), (1, dt.date(2023, 7, 1), "B"), (2, dt.date(2023, 7, 1), "C")],
                                   "EMPLOYEE_CODE bigint, D date, POSITION_EN string")
    v = build_versions(states, "EMPLOYEE_CODE", "D", ["POSITION_EN"])
    return number_versions(v, "EMPLOYEE_CODE", "SALES_REPRESENTATIVE_SK")


def test_yearly_facts(spark):
    dim = _rep_dim(spark)
    sk = {(r.EMPLOYEE_CODE, r.VALID_FROM): r.SALES_REPRESENTATIVE_SK for r in dim.collect()}
    sat = spark.createDataFrame([(2022, 1, 3), (2023, 1, 4), (2023, 2, 1), (2023, 9, 2), (2023, 1, 4)],
                                "YEAR bigint, SALES_REPRESENTATIVE_CODE bigint, SATISFACTION_TYPE_CODE bigint")
    got = sorted(tuple(r) for r in fact_satisfaction(sat, dim).collect())
    assert got == sorted([(2022, sk[(1, dt.date(1900, 1, 1))], 3), (2023, sk[(1, dt.date(2023, 7, 1))], 4),
                          (2023, sk[(2, dt.date(2023, 7, 1))], 1), (2023, -1, 2)])
    tr = spark.createDataFrame([(2023, 2, 7)], "YEAR bigint, SALES_REPRESENTATIVE_CODE bigint, COURSE_CODE bigint")
    assert [tuple(r) for r in fact_training(tr, dim).collect()] == [(2023, sk[(2, dt.date(2023, 7, 1))], "7")]
