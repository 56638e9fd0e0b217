"""Published warehouse tables: checks reject bad tables and keep the previous version readable."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import data_dir
from dwforge.plans import published
from dwforge.plans.published import TableCheckFailed, check_rows, check_versions, warehouse_store


def test_version_check_rejects_overlap_and_repeats(spark):
    d = dt.date
    ok = spark.createDataFrame([(1, 1, d(1900, 1, 1), d(2023, 7, 1)), (1, 2, d(2023, 7, 1), None), (2, 3, d(1900, 1, 1), None)],
                               "K bigint, SK bigint, VALID_FROM date, VALID_TILL date")
    check_versions("K", ["SK"])(ok)
    overlap = spark.createDataFrame([(1, 1, d(1900, 1, 1), d(2024, 1, 1)), (1, 2, d(2023, 7, 1), None)],
                                    "K bigint, SK bigint, VALID_FROM date, VALID_TILL date")
    with pytest.raises(TableCheckFailed):
        check_versions("K", ["SK"])(overlap)
    two_open = spark.createDataFrame([(1, 1, d(1900, 1, 1), None), (1, 2, d(2023, 7, 1), None)],
                                     "K bigint, SK bigint, VALID_FROM date, VALID_TILL date")
    with pytest.raises(TableCheckFailed):
        check_versions("K", ["SK"])(two_open)
    with pytest.raises(TableCheckFailed):
        check_versions("K", ["SK"])(ok.unionByName(ok.limit(1)))
    with pytest.raises(TableCheckFailed):
        check_rows(ok.limit(2))(ok)


def test_fact_tables_are_published_by_year(spark):
    src = data_dir("sf0.001")
    out = published.fact_order_details_table(spark, src)
    assert out.count() == spark.read.parquet(f"{src}/order_details.parquet").count()
    current = warehouse_store(spark).current()
    assert "order_details" in current
    assert spark.read.parquet(current["order_details"]).select("ORDER_YEAR").distinct().count() >= 6
