"""Jobs that build a warehouse table, check it and publish it as a new version.

Each table lives in the versioned store under ``<output root>/warehouse``: a run writes a new
folder, checks it and then commits a manifest, so readers keep the previous version until the new
one is complete. Checks: dimension keys never repeat and versions of one entity never overlap;
every fact has exactly as many rows as its staging table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwforge.operators.publish import VersionedStore
from dwforge.plans import dimensions as dims
from dwforge.plans import facts
from dwforge.plans.base import valid_feed
from dwforge.session import output_root
from dwforge.sources.tables import read_table


class TableCheckFailed(RuntimeError):
    pass


def warehouse_store(spark: SparkSession) -> VersionedStore:
    return VersionedStore(spark, f"{output_root(spark)}/warehouse")


def _publish(spark: SparkSession, name: str, df: DataFrame, partition_by: list[str] | None = None,
             check=None, derive: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    store = warehouse_store(spark)
    run = store.new_run()
    path = store.write(df, name, run, partition_by, derive)
    written = store.load(path)
    if check is not None:
        check(written)
    store.publish(name, {name: path}, run)
    return written


def check_versions(key: str | Column, unique: list[str]):
    """A check that fails when the ``unique`` columns repeat or two versions of one entity overlap."""
    entity = F.col(key) if isinstance(key, str) else key

    def run(dim: DataFrame) -> None:
        if dim.groupBy(*unique).count().where(F.col("count") > 1).limit(1).count():
            raise TableCheckFailed(f"{', '.join(unique)} repeats")
        w = Window.partitionBy(entity).orderBy("VALID_FROM")
        v = dim.where(entity.isNotNull()).select(
            "VALID_FROM", F.lag("VALID_TILL").over(w).alias("_prev_till"),
            F.lag(F.col("VALID_TILL").isNull()).over(w).alias("_prev_open"))
        bad = v.where(F.col("_prev_open") | (F.col("_prev_till") > F.col("VALID_FROM")))
        if bad.limit(1).count():
            raise TableCheckFailed(f"versions of one {key} overlap")
    return run


def check_rows(expected: DataFrame):
    def run(fact: DataFrame) -> None:
        got, want = fact.count(), expected.count()
        if got != want:
            raise TableCheckFailed(f"{got} fact rows for {want} staging rows")
    return run


def scd2_site_history_table(spark: SparkSession, src: str) -> DataFrame:
    """Site history written as a new dimension version (the previous stays readable meanwhile)."""
    return _publish(spark, "site_history", dims.scd2_site_history(spark, src),
                    check=check_versions("SITE_CODE", ["SITE_CODE", "VALID_FROM"]))


def dim_customer_site_table(spark: SparkSession, src: str) -> DataFrame:
    """The customer-site dimension, checked for repeated keys and overlapping versions, published."""
    site = F.coalesce("PK_RETAILER_SITE", "PK_CUSTOMER_STORE")
    return _publish(spark, "customer_site", dims.dim_customer_site(spark, src).select(*dims.SITE_DIM_COLUMNS),
                    check=check_versions(site, ["CUSTOMER_STORE_SK"]))


def fact_order_details_table(spark: SparkSession, src: str) -> DataFrame:
    """Order line fact written partitioned by order year; its row count must equal order_details."""
    f = facts.keyed_order_lines(spark, src)
    out = _publish(spark, "order_details", f, ["ORDER_YEAR"], check_rows(read_table(spark, src, "order_details")), facts.with_measures)
    return out.select(*facts.ORDER_FACT_COLUMNS)


def fact_returned_item_table(spark: SparkSession, src: str) -> DataFrame:
    """Return fact written partitioned by return year; its row count must equal returned_item."""
    f = facts.fact_returned_item(spark, src)
    out = _publish(spark, "returned_item", f, ["RETURN_YEAR"], check_rows(read_table(spark, src, "returned_item")))
    return out.select(*facts.RETURN_FACT_COLUMNS)


def fact_product_forecast_table(spark: SparkSession, src: str) -> DataFrame:
    """Forecast fact written partitioned by year."""
    f = facts.fact_product_forecast(spark, src)
    out = _publish(spark, "product_forecast", f, ["YEAR"], check_rows(valid_feed(spark, src, "product_forecast")))
    return out.select("PRODUCT_NUMBER", "YEAR", "MONTH", "EXPECTED_VOLUME")


def fact_inventory_levels_table(spark: SparkSession, src: str) -> DataFrame:
    """Inventory fact written partitioned by year."""
    f = facts.fact_inventory_levels(spark, src)
    out = _publish(spark, "inventory_levels", f, ["INVENTORY_YEAR"], check_rows(valid_feed(spark, src, "inventory_levels")))
    return out.select("INVENTORY_YEAR", "INVENTORY_MONTH", "PRODUCT_NUMBER", "INVENTORY_COUNT")
