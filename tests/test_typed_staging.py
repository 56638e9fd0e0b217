"""Values that don't fit, keys spelled differently, stored types and very large amounts."""

from __future__ import annotations

import decimal
import os
import tempfile

import pytest

from conftest import data_dir
from dwforge.operators.publish import VersionedStore
from dwforge.plans.sales_reports import turnover_profit_by_territory_line_year
from dwforge.sources.tables import read_table


class Replaced:
    """Source tables of a folder with one of them replaced."""

    def __init__(self, spark, name, rows):
        self.spark, self.name, self.rows = spark, name, rows

    def table(self, name):
        return self.rows if name == self.name else read_table(self.spark, data_dir("sf0.001"), name)


def test_partition_columns_keep_their_type_and_leftovers_go(spark):
    root = tempfile.mkdtemp(prefix="dwforge-typed-")
    store = VersionedStore(spark, root)
    rows = spark.createDataFrame([(1, 2020, "a"), (2, 2021, "b")], "K int, YEAR bigint, T string")
    left = store.write(rows, "t", store.new_run(), ["YEAR"])
    run = store.new_run()
    store.publish("g", {"t": store.write(rows, "t", run, ["YEAR"])}, run)
    store.discard_unpublished()
    assert not os.path.exists(left)
    read = VersionedStore(spark, root).read("t")
    assert dict(read.dtypes) == dict(rows.dtypes) and read.count() == 2


def test_very_large_lines_count(spark):
    folder = tempfile.mkdtemp(prefix="dwforge-large-")
    for name in ["retailer_site", "customer_store", "nation", "region", "product", "product_type"]:
        read_table(spark, data_dir("sf0.001"), name).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([(1, -5, "2020-01-02")], "ORDER_NUMBER long, RETAILER_SITE_CODE long, ORDER_DATE string").write.parquet(f"{folder}/order_header.parquet")
    spark.createDataFrame([(1, 1, -5, 10**9, 1.0, 10.0**6, 10.0**6)], "ORDER_DETAIL_CODE long, ORDER_NUMBER long, PRODUCT_NUMBER long, QUANTITY long, "
                          "UNIT_COST double, UNIT_PRICE double, UNIT_SALE_PRICE double").write.parquet(f"{folder}/order_details.parquet")
    row = turnover_profit_by_territory_line_year(spark, folder).first()
    assert (row.TURNOVER, row.LINES) == (decimal.Decimal(10**15), 1)
