"""Publishing with several writers, and orders added to the published fact. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from dwforge.operators.publish import Superseded, VersionedStore
from dwforge.plans import increments
from dwforge.plans.facts import ORDER_FACT_COLUMNS, keyed_headers, keyed_lines, order_fact_rows, with_measures
from dwforge.plans.increments import add_orders

LINES = ("ORDER_DETAIL_CODE bigint, ORDER_NUMBER bigint, PRODUCT_NUMBER bigint, QUANTITY bigint, UNIT_COST double, UNIT_PRICE double, "
         "UNIT_SALE_PRICE double")
HEADERS = ("ORDER_NUMBER bigint, RETAILER_NAME string, RETAILER_SITE_CODE bigint, RETAILER_CONTACT_CODE bigint, SALES_STAFF_CODE bigint, "
           "SALES_BRANCH_CODE bigint, ORDER_DATE string, ORDER_METHOD_CODE bigint")


@pytest.fixture(scope="module")
def dims(spark):
    first, change = dt.date(1900, 1, 1), dt.date(2021, 7, 1)
    sites = spark.createDataFrame([(1, 7, None, first, change), (2, 7, None, change, None)],
                                  "CUSTOMER_STORE_SK bigint, PK_RETAILER_SITE bigint, PK_CUSTOMER_STORE bigint, VALID_FROM date, VALID_TILL date")
    staff = spark.createDataFrame([(1, 5, first, None)], "SALES_REPRESENTATIVE_SK bigint, EMPLOYEE_CODE bigint, VALID_FROM date, VALID_TILL date")
    return sites, staff


def line(code, order):
    return (code, order, 100 + code, code % 4, 1.0, 4.0, 3.0)


def header(order, date):
    return (order, f"shop {order}", 7, None, 5, 1, date, 2)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_writers_at_once_lose_nothing(spark, tmp_path):
    root = str(tmp_path / "store")

    def write(k: int) -> None:
        store = VersionedStore(spark, root)
        run = store.new_run()
        store.publish(f"g{k}", {f"t{k}": store.write(spark.range(k + 1), f"t{k}", run)}, run)

    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(write, range(16)))
    store = VersionedStore(spark, root)
    assert store.version().number == 16
    assert {name: store.load(path).count() for name, path in store.current().items()} == {f"t{k}": k + 1 for k in range(16)}


def test_a_table_made_from_an_older_state_is_refused(spark, tmp_path):
    store, other = VersionedStore(spark, str(tmp_path)), VersionedStore(spark, str(tmp_path))
    run = store.new_run()
    store.publish("g", {"t": store.write(spark.range(1), "t", run)}, run)
    seen, run = store.version(), other.new_run()
    other.publish("h", {"u": other.write(spark.range(2), "u", run)}, run)
    run = store.new_run()
    store.publish("g", {"t": store.write(spark.range(3), "t", run)}, run, since=seen)  # another table doesn't matter
    run = other.new_run()
    with pytest.raises(Superseded):
        other.publish("g", {"t": other.write(spark.range(4), "t", run)}, run, since=seen)
    assert store.read("t").count() == 3 and store.read("u").count() == 2


def test_only_touched_years_are_written(spark, dims, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    first = spark.createDataFrame([header(1, "2020-05-01"), header(2, "02-01-2021")], HEADERS)
    none = first.limit(0)
    fact = add_orders(store, spark.createDataFrame([line(10, 1), line(11, 2), line(12, 3), line(13, None)], LINES), first, none, *dims)
    assert sorted((r.ORDER_CODE, r.ORDER_YEAR, r.CUSTOMER_STORE_SK) for r in fact.where("ORDER_YEAR is not null").collect()) == [(10, 2020, 1), (11, 2021, 1)]
    before = store.version().tables["order_details"]["parts"]

    # order 3 arrives after its line, and dates from 2021; order 4 is new
    second = spark.createDataFrame([header(3, "2021-08-01"), header(4, "n/a")], HEADERS)
    more = spark.createDataFrame([line(14, 4), line(15, 2)], LINES)
    fact = add_orders(store, more, second, first, *dims)
    assert sorted((r.ORDER_CODE, r.ORDER_YEAR, r.CUSTOMER_STORE_SK, r.RETAILER_NAME) for r in fact.where("ORDER_CODE <> 13").collect()) == [
        (10, 2020, 1, "shop 1"), (11, 2021, 1, "shop 2"), (12, 2021, 2, "shop 3"), (14, None, -1, "shop 4"), (15, 2021, 1, "shop 2")]
    after = store.version()
    parts = after.tables["order_details"]["parts"]
    assert parts["ORDER_YEAR=2020"] == before["ORDER_YEAR=2020"] and parts["ORDER_YEAR=2021"] != before["ORDER_YEAR=2021"]

    # rows of 2021 that were there aren't written again
    assert before["ORDER_YEAR=2021"][0] in parts["ORDER_YEAR=2021"] and len(parts["ORDER_YEAR=2021"]) == 2

    again = add_orders(store, more, second, first, *dims)
    assert store.version() == after and rows(again) == rows(fact)


@pytest.mark.parametrize("seed", [1, 2])
def test_any_split_gives_the_full_fact(spark, dims, tmp_path, seed):
    draw = random.Random(seed)
    dates = ["2019-12-31", "2020-02-30", "01-07-2021", "2021-06-30 10:00:00", None, "2022-01-01"]
    headers = [header(k, draw.choice(dates)) for k in range(12)]
    lines = [line(k, draw.choice([None, *range(15)])) for k in range(40)]
    store = VersionedStore(spark, str(tmp_path))
    arrived = spark.createDataFrame([], HEADERS)
    lots = [(draw.sample(lines, 15), draw.sample(headers, 4)) for _ in range(2)] + [(lines, headers)]  # rows come again and again
    for some_lines, some_headers in lots:
        delivered = spark.createDataFrame(some_headers, HEADERS)
        fact = add_orders(store, spark.createDataFrame(some_lines, LINES), delivered, arrived, *dims)
        arrived = arrived.union(delivered)
    want = order_fact_rows(spark.createDataFrame(lines, LINES), keyed_headers(spark.createDataFrame(headers, HEADERS), *dims))
    assert rows(fact) == rows(want)


def test_a_year_with_many_folders_is_written_as_one(spark, dims, tmp_path, monkeypatch):
    monkeypatch.setattr(increments, "MOST_FOLDERS", 2)
    store, none = VersionedStore(spark, str(tmp_path)), spark.createDataFrame([], HEADERS)
    orders = spark.createDataFrame([header(1, "2020-05-01")], HEADERS)
    counts = []
    for code in range(3):
        fact = add_orders(store, spark.createDataFrame([line(code, 1)], LINES), orders, orders if code else none, *dims)
        counts.append(len(store.version().tables["order_details"]["parts"]["ORDER_YEAR=2020"]))
    assert counts == [1, 2, 1] and sorted(r.ORDER_CODE for r in fact.collect()) == [0, 1, 2]


def test_columns_that_follow_from_others_are_made_after_rows_are_gathered(spark, dims, tmp_path):
    store, seen = VersionedStore(spark, str(tmp_path)), []

    def derive(gathered):
        seen.append(gathered._jdf.queryExecution().analyzed().toString())
        return with_measures(gathered)

    lines, headers = spark.createDataFrame([line(1, 1)], LINES), spark.createDataFrame([header(1, "2020-05-01")], HEADERS)
    rows_to_move = keyed_lines(lines, keyed_headers(headers, *dims))
    assert not {"TURNOVER", "PROFIT", "MARGIN", "DISCOUNT"} & set(rows_to_move.columns)
    written = store.load(store.write(rows_to_move, "fact", store.new_run(), ["ORDER_YEAR"], derive))
    assert seen[0].startswith("RebalancePartitions")
    assert rows(written.select(*ORDER_FACT_COLUMNS)) == rows(order_fact_rows(lines, keyed_headers(headers, *dims)))
