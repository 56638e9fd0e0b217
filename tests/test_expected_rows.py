"""Jobs over small source tables whose results are written out by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from conftest import data_dir
from dwforge.plans import customer_reports, dimensions, returns_reports, warehouse
from dwforge.sources.tables import read_table

FIRST, SECOND, ALWAYS = dt.date(2022, 1, 1), dt.date(2023, 7, 1), dt.date(1900, 1, 1)


def source(spark, **tables):
    """A folder with the given tables; columns that a row leaves out are null."""
    folder = tempfile.mkdtemp(prefix="dwforge-rows-")
    for name, rows in tables.items():
        schema = read_table(spark, data_dir("sf0.001"), name).schema
        assert all(set(r) <= set(schema.names) for r in rows)
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_contacts_follow_their_site(spark):
    site = lambda code, city, date: {"RETAILER_SITE_CODE": code, "CITY": city, "SNAPSHOT_DATE": date}
    order = lambda number, contact, at, date: {"ORDER_NUMBER": number, "RETAILER_CONTACT_CODE": contact, "RETAILER_SITE_CODE": at, "ORDER_DATE": date}
    src = source(spark, customer_store=[],
                 retailer_site=[site(1, "Bern", FIRST), site(1, "Basel", SECOND), site(2, "Rome", FIRST), site(2, "Rome", SECOND)],
                 order_header=[order(1, 7, 2, "2022-02-01"), order(2, 7, 1, "2022-03-01"), order(3, 8, 99, "2022-03-01"), order(4, None, 1, "2022-03-01"),
                               order(5, 9, None, None)])
    # site 1 has keys 1 and 3, as its second version opened after site 2's only one
    assert rows_of(dimensions.dim_customer_contact(spark, src)) == [
        (1, 1, 7, ALWAYS, SECOND), (2, -1, 8, ALWAYS, None), (3, -1, 9, ALWAYS, None), (4, 3, 7, SECOND, None)]


def test_branches_open_and_close(spark):
    src = source(spark, sales_staff=[{"SALES_STAFF_CODE": 1, "SALES_BRANCH_CODE": 5, "SNAPSHOT_DATE": FIRST},
                                     {"SALES_STAFF_CODE": 1, "SALES_BRANCH_CODE": 6, "SNAPSHOT_DATE": SECOND}],
                 sales_representative=[{"SALES_REPRESENTATIVE_CODE": 1, "SALES_OFFICE_CODE": 6, "SNAPSHOT_DATE": SECOND},
                                       {"SALES_REPRESENTATIVE_CODE": 2, "SNAPSHOT_DATE": SECOND}])
    assert rows_of(dimensions.dim_sales_branch(spark, src)) == [
        (-1, None, None, None, ALWAYS, None), (1, 5, "5", None, ALWAYS, SECOND), (2, 6, "6", "6", SECOND, None)]


def test_code_lists(spark):
    src = source(spark, order_header=[{"ORDER_METHOD_CODE": 3}, {"ORDER_METHOD_CODE": 3}, {"ORDER_METHOD_CODE": None}],
                 returned_item=[{"RETURN_REASON_CODE": 1}, {"RETURN_REASON_CODE": 2}])
    assert rows_of(dimensions.dim_lookups(spark, src)) == [("order_method", "3", None), ("return_reason", "1", None), ("return_reason", "2", None)]


def test_name_variants(spark):
    names = ["Café  Sol", " café sol ", "CAFÉ SOL", "Straße", "STRASSE", "  ", None]
    src = source(spark, order_header=[{"ORDER_NUMBER": i, "RETAILER_NAME": n, "RETAILER_SITE_CODE": 4} for i, n in enumerate([*names, "Café  Sol"])]
                 + [{"ORDER_NUMBER": 50, "RETAILER_NAME": "straße"}])
    assert rows_of(customer_reports.retailer_name_match(spark, src)) == [
        (4, "", 1, 1), (4, "café sol", 3, 4), (4, "strasse", 2, 2), (None, "strasse", 1, 1)]


def test_return_rates(spark):
    line = lambda code, product, quantity: {"ORDER_DETAIL_CODE": code, "PRODUCT_NUMBER": product, "QUANTITY": quantity}
    back = lambda code, at, quantity: {"RETURN_CODE": code, "ORDER_DETAIL_CODE": at, "RETURN_QUANTITY": quantity}
    src = source(spark, order_details=[line(1, 10, 4), line(2, 10, 6), line(3, 11, 5), line(4, None, 5), line(5, 12, 0)],
                 returned_item=[back(1, 1, 1), back(2, 1, 2), back(3, 4, 1), back(4, 5, 1), back(5, None, 1), back(6, 99, 1)])
    assert rows_of(returns_reports.return_rate_by_product(spark, src)) == [(10, 10, 3, 0.3), (11, 5, 0, 0.0)]


def test_warehouse_constraints(spark):
    day = dt.date(2024, 1, 1)
    fact = "CUSTOMER_STORE_SK long, SALES_REPRESENTATIVE_SK long, PRODUCT_NUMBER long"
    tables = {
        "customer_site": spark.createDataFrame([(-1, day), (1, day), (1, None)], "CUSTOMER_STORE_SK long, VALID_FROM date"),
        "sales_representative": spark.createDataFrame([(-1, day)], "SALES_REPRESENTATIVE_SK long, VALID_FROM date"),
        "product": spark.createDataFrame([(5,), (None,)], "PRODUCT_NUMBER long"), "date": spark.createDataFrame([(day,)], "FULL_DATE date"),
        "order_details": spark.createDataFrame([(1, 1, -1, 5, day, 1, 1), (2, 9, -1, 6, day, 1, None), (3, 9, 4, 6, None, 1, 1)],
                                               f"ORDER_CODE long, {fact}, ORDER_DATE date, QUANTITY long, TURNOVER long"),
        "returned_item": spark.createDataFrame([(1, -1, -1, 5, day, 1)], f"RETURN_CODE long, {fact}, RETURN_DATE date, RETURN_QUANTITY long"),
        "sales_target": spark.createDataFrame([(-1, 5)], "SALES_REPRESENTATIVE long, PRODUCT_NUMBER long"),
        "product_forecast": spark.createDataFrame([(8,)], "PRODUCT_NUMBER long"), "inventory_levels": spark.createDataFrame([(None,)], "PRODUCT_NUMBER long"),
    }
    report = rows_of(warehouse.constraint_violations(tables))
    assert len(report) == len({r[:3] for r in report}) == 27
    assert {r for r in report if r[3]} == {
        ("customer_site", "CUSTOMER_STORE_SK", "key", 1), ("customer_site", "VALID_FROM", "required", 1), ("product", "PRODUCT_NUMBER", "key", 1),
        ("order_details", "ORDER_DATE", "required", 1), ("order_details", "TURNOVER", "required", 1),
        ("order_details", "CUSTOMER_STORE_SK", "references customer_site", 2), ("order_details", "SALES_REPRESENTATIVE_SK", "references sales_representative", 1),
        ("order_details", "PRODUCT_NUMBER", "references product", 2), ("product_forecast", "PRODUCT_NUMBER", "references product", 1)}


def test_constraints_of_the_built_warehouse(spark):
    report = warehouse.warehouse_constraints(spark, data_dir("sf0.001"))
    assert report.count() == 27
    assert report.where("RULE = 'key' and VIOLATIONS > 0").count() == 0
    assert report.where("COLUMN_NAME in ('CUSTOMER_STORE_SK', 'SALES_REPRESENTATIVE_SK', 'SALES_REPRESENTATIVE') and VIOLATIONS > 0").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_newest_staff_extract_equals_a_full_build(spark, folder):
    applied = warehouse.warehouse_apply_staff_snapshot(spark, data_dir(folder))
    assert rows_of(applied) == rows_of(dimensions.dim_sales_representative(spark, data_dir(folder)))
