"""Change feeds, late extracts, sites without codes, rows set aside and stock months. All rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from dwforge.operators.changes import apply_changes, change_feed
from dwforge.operators.linkage import link
from dwforge.operators.scd2 import apply_extract, build_versions, insert_extract, number_versions
from dwforge.plans import inventory_reports
from test_expected_rows import rows_of, source


def test_feed_leads_from_the_old_version_to_the_new(spark):
    draw = random.Random(5)

    def version():
        return spark.createDataFrame([(k, draw.choice([None, "", "a"]), draw.choice([None, 1])) for k in range(60) if draw.random() < 0.7],
                                     "K bigint, NAME string, N bigint")

    old, new = version(), version()
    feed = change_feed(old, new, ["K"])
    assert rows_of(apply_changes(old, feed, ["K"])) == rows_of(new)
    before, after = ({r.K: tuple(r) for r in v.collect()} for v in (old, new))
    want = {k: "insert" if k not in before else "delete" if k not in after else "update" for k in before | after if before.get(k) != after.get(k)}
    assert {r.K: r.OPERATION for r in feed.collect()} == want
    assert change_feed(new, new, ["K"]).count() == 0


@pytest.mark.parametrize("order", list(itertools.permutations(range(3)))[1:])
def test_extracts_in_any_order_give_the_same_versions(spark, order):
    dates = [dt.date(2022, 1, 1), dt.date(2023, 7, 1), dt.date(2025, 1, 1)]
    draw = random.Random(6)
    rows = [(k, d, draw.choice(["A", "B", None])) for k in range(25) for d in dates if draw.random() < 0.8]
    states = spark.createDataFrame(rows, "K bigint, D date, CITY string")
    arrived = [dates[order[0]]]
    dim = number_versions(build_versions(states.where(F.col("D") == F.lit(arrived[0])), "K", "D", ["CITY"]), "K", "SK")
    for d in (dates[i] for i in order[1:]):
        before = {r.SK: r.K for r in dim.collect()}
        if d > max(arrived):
            dim = apply_extract(dim, states.where(F.col("D") == F.lit(d)).drop("D"), "K", "SK", ["CITY"], [], d)
        else:
            known = states.where(F.col("D").isin([*arrived, d]))
            dim = insert_extract(dim, known, known.select("D"), "K", "SK", ["CITY"], [], "D", d)
        arrived.append(d)
        after = {r.SK: r.K for r in dim.collect()}
        assert after.items() >= before.items()  # no key is lost or goes to another entity
    assert rows_of(dim.drop("SK").select("K", "CITY", "VALID_FROM", "VALID_TILL")) == rows_of(
        build_versions(states, "K", "D", ["CITY"]).select("K", "CITY", "VALID_FROM", "VALID_TILL"))


def test_links_without_codes(spark):
    draw = random.Random(7)
    places = [(k, f"{draw.randint(1, 900)} {draw.choice(['Oak', 'Elm', 'Ash'])}{k} road", f"{draw.randint(10000, 99999)}", f"town {k % 40}") for k in range(300)]
    changed = [(k + 1000, *(draw.choice([None, "elsewhere 1", x[:-1] + "x"]) if i == k % 4 else x for i, x in enumerate(rest)))
               for k, *rest in places if k % 10]  # one attribute of most is missing, different or misspelt
    schema = "K bigint, STREET string, ZIP string, TOWN string"
    # copies of one place are paired off, each with one
    left = spark.createDataFrame([*places, *((500 + k, "1 mall", "00001", "hub") for k in range(40))], schema)
    right = spark.createDataFrame([*changed, *((1500 + k, "1 mall", "00001", "hub") for k in range(30))], schema)
    pairs = link(left, right, "K", ["STREET", "ZIP", "TOWN"], [["STREET"], ["ZIP"]]).collect()
    assert len({p.left_key for p in pairs}) == len({p.right_key for p in pairs}) == len(pairs)
    right_ones = sum(p.right_key - p.left_key == 1000 for p in pairs if p.left_key < 500)
    assert right_ones >= 0.9 * len(changed) and sum(p.left_key < 500 for p in pairs) - right_ones <= 0.02 * len(changed)
    assert sum(p.left_key >= 500 for p in pairs) == 30
    assert link(left.limit(0), right, "K", ["STREET", "ZIP", "TOWN"], [["STREET"]]).count() == 0


def test_stock_months(spark):
    def count(year, month, n):
        return {"PRODUCT_NUMBER": "5", "INVENTORY_YEAR": str(year), "INVENTORY_MONTH": str(month), "INVENTORY_COUNT": str(n)}

    src = source(
        spark, inventory_levels=[count(2023, 11, 10), count(2023, 12, 20), count(2024, 1, 25), count(2024, 2, 1), count(2024, 2, 2), count(2024, 3, 0),
                                 count(2024, 6, -4), count(2024, 13, 9)],
        order_header=[{"ORDER_NUMBER": 1, "ORDER_DATE": "2024-01-31"}, {"ORDER_NUMBER": 2, "ORDER_DATE": "n/a"}],
        order_details=[{"ORDER_DETAIL_CODE": 1, "ORDER_NUMBER": 1, "PRODUCT_NUMBER": 5, "QUANTITY": 8}, {"ORDER_DETAIL_CODE": 2, "ORDER_NUMBER": 1, "PRODUCT_NUMBER": 5},
                       {"ORDER_DETAIL_CODE": 3, "ORDER_NUMBER": 2, "PRODUCT_NUMBER": 5, "QUANTITY": 100}],
        returned_item=[{"RETURN_CODE": 1, "ORDER_DETAIL_CODE": 3, "RETURN_DATE": "01-01-2024", "RETURN_QUANTITY": 3}])
    # January 2024 follows December 2023; February has two counts, so it and March tell nothing
    assert rows_of(inventory_reports.implied_stock_receipts(spark, src)) == [(5, 2023, 12, 10, 20, 0, 0, 10), (5, 2024, 1, 20, 25, 8, 3, 10)]
    assert rows_of(inventory_reports.stock_every_month(spark, src)) == [
        (5, 2023, 11, 10, 0), (5, 2023, 12, 20, 0), (5, 2024, 1, 25, 0), (5, 2024, 2, 25, 1), (5, 2024, 3, 0, 0), (5, 2024, 4, 0, 1),
        (5, 2024, 5, 0, 2), (5, 2024, 6, -4, 0)]
