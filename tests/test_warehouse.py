"""Warehouse invariants: a rerun writes identical tables, facts keep their staging row counts,
every fact key resolves, and applying the newest extract equals a full build."""

from __future__ import annotations

import os
import tempfile

from conftest import data_dir
from dwforge.operators.publish import VersionedStore
from dwforge.plans import dimensions, warehouse


def _tables(spark, root):
    current = VersionedStore(spark, root).current()
    return {t: sorted(tuple(r) for r in spark.read.parquet(p).collect()) for t, p in current.items()}


def test_build_rerun_counts_and_keys(spark):
    src = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="dwforge-wh-")
    counts = {r.TABLE_NAME: r.ROWS for r in warehouse.warehouse_build(spark, src, root).collect()}
    first = _tables(spark, root)
    warehouse.warehouse_build(spark, src, root)
    assert _tables(spark, root) == first
    for fact, table in [("order_details", "order_details"), ("returned_item", "returned_item")]:
        assert counts[fact] == spark.read.parquet(os.path.join(src, f"{table}.parquet")).count()
    current = VersionedStore(spark, root).current()
    site_keys = {r[0] for r in spark.read.parquet(current["customer_site"]).select("CUSTOMER_STORE_SK").collect()}
    rep_keys = {r[0] for r in spark.read.parquet(current["sales_representative"]).select("SALES_REPRESENTATIVE_SK").collect()}
    assert -1 in site_keys and -1 in rep_keys
    facts = spark.read.parquet(current["order_details"])
    assert {r[0] for r in facts.select("CUSTOMER_STORE_SK").distinct().collect()} <= site_keys
    assert {r[0] for r in facts.select("SALES_REPRESENTATIVE_SK").distinct().collect()} <= rep_keys
    assert spark.read.parquet(current["order_details"]).select("ORDER_YEAR").distinct().count() > 1


def test_apply_snapshot_equals_full_build(spark):
    for folder in ["sf0.001", "odd"]:
        src = data_dir(folder)
        applied = warehouse.warehouse_apply_snapshot(spark, src, tempfile.mkdtemp(prefix="dwforge-apply-"))
        full = dimensions.dim_customer_site(spark, src)
        key = lambda r: tuple((x is None, str(x)) for x in r)
        assert sorted(map(tuple, applied.collect()), key=key) == sorted(map(tuple, full.collect()), key=key)
