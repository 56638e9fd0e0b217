"""Shared fixtures: one local Spark session, the source folders and a DuckDB comparison helper."""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["order_header", "order_details", "returned_item", "product", "product_type", "retailer_site",
          "customer_store", "sales_staff", "sales_representative", "sales_target", "inventory_levels",
          "product_forecast", "nation", "region"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("dwforge-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dwforge-test-ckpt-"))
    if not session.conf.get("spark.dwforge.outputRoot", None):
        session.conf.set("spark.dwforge.outputRoot", tempfile.mkdtemp(prefix="dwforge-test-out-"))
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return data_dir("sf0.01")


def duck(src: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(src, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def rows_of_spark(df):
    return sorted([tuple(_norm(v) for v in r) for r in df.collect()], key=_key)


def rows_of_sql(con, sql):
    return sorted([tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()], key=_key)


def assert_same_rows(df, con, sql):
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (g, w)
            elif isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
                assert a is not None and b is not None and decimal.Decimal(a) == decimal.Decimal(b) or a == b, (g, w)
            else:
                assert a == b, (g, w)
