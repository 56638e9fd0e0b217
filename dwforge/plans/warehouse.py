"""Building the star schema in one job, checking its constraints, and applying new extracts to the site
and representative dimensions.

``warehouse_build`` writes the dimensions first, reads them back and builds the facts from the
written dimensions (so each dimension is computed once and the facts' plans stay short), checks
that every fact key resolves to a dimension row or -1, and publishes all eleven tables through
one manifest only when the build is complete. Facts are partitioned by year.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwforge.operators import checks
from dwforge.operators.publish import VersionedStore
from dwforge.plans import dimensions as dims
from dwforge.plans import facts
from dwforge.session import new_run_dir, output_root
from dwforge.sources.tables import SNAPSHOT


class UnresolvedKeys(RuntimeError):
    pass


def _key_orphans(fact: DataFrame, col: str, dim: DataFrame, dim_col: str) -> int:
    keys = fact.select(col).distinct()
    return keys.join(dim.select(F.col(dim_col).alias(col)), col, "left_anti").count()


def warehouse_build(spark: SparkSession, src: str, root: str | None = None) -> DataFrame:
    """Build and publish the warehouse; one row per table with its row count."""
    store = VersionedStore(spark, root or f"{output_root(spark)}/warehouse_build")
    run = store.new_run()
    paths: dict[str, str] = {}

    def put(name: str, df: DataFrame, partition_by: list[str] | None = None, derive: Callable | None = None) -> DataFrame:
        paths[name] = store.write(df, name, run, partition_by, derive)
        return store.load(paths[name])

    # independent tables are separate Spark jobs, submitted together from threads of the Spark
    # driver; any failure is raised here, before anything is published
    with ThreadPoolExecutor(max_workers=6) as pool:
        first = {
            "site": pool.submit(lambda: put("customer_site", dims.dim_customer_site(spark, src))),
            "rep": pool.submit(lambda: put("sales_representative", dims.dim_sales_representative(spark, src))),
            "date": pool.submit(lambda: put("date", dims.dim_date(spark, src))),
            "product": pool.submit(lambda: put("product", dims.dim_product(spark, src))),
            "forecast": pool.submit(lambda: put("product_forecast", facts.fact_product_forecast(spark, src), ["YEAR"])),
            "inventory": pool.submit(lambda: put("inventory_levels", facts.fact_inventory_levels(spark, src), ["INVENTORY_YEAR"])),
        }
        done = {k: f.result() for k, f in first.items()}
    site, rep, date = done["site"], done["rep"], done["date"]
    with ThreadPoolExecutor(max_workers=4) as pool:
        second = [
            pool.submit(lambda: put("month_year", date.select("YEAR", "MONTH", "QUARTER").distinct())),
            pool.submit(lambda: put("year", date.select("YEAR").distinct())),
        ]
        target_f = pool.submit(lambda: put("sales_target", facts.fact_sales_target(spark, src, rep), ["SALES_YEAR"]))
        orders = put("order_details", facts.keyed_order_lines(spark, src, site, rep), ["ORDER_YEAR"], facts.with_measures)
        returns = put("returned_item", facts.fact_returned_item(spark, src, orders), ["RETURN_YEAR"])
        target = target_f.result()
        for f in second:
            f.result()

    unresolved = (
        _key_orphans(orders, "CUSTOMER_STORE_SK", site, "CUSTOMER_STORE_SK")
        + _key_orphans(orders, "SALES_REPRESENTATIVE_SK", rep, "SALES_REPRESENTATIVE_SK")
        + _key_orphans(returns, "CUSTOMER_STORE_SK", site, "CUSTOMER_STORE_SK")
        + _key_orphans(returns, "SALES_REPRESENTATIVE_SK", rep, "SALES_REPRESENTATIVE_SK")
        + _key_orphans(target, "SALES_REPRESENTATIVE", rep, "SALES_REPRESENTATIVE_SK")
    )
    if unresolved:
        raise UnresolvedKeys(f"{unresolved} fact keys match no dimension row")
    for name, dim_df, key in [("customer_site", site, "CUSTOMER_STORE_SK"), ("sales_representative", rep, "SALES_REPRESENTATIVE_SK")]:
        if dim_df.groupBy(key).count().where("count > 1").limit(1).count():
            raise UnresolvedKeys(f"{name} repeats a surrogate key")
    store.publish("warehouse", paths, run)
    counts = [(name, spark.read.parquet(path).count()) for name, path in paths.items()]
    order = ["customer_site", "sales_representative", "product", "date", "month_year", "year", "order_details",
             "returned_item", "product_forecast", "inventory_levels", "sales_target"]
    counts.sort(key=lambda x: order.index(x[0]))
    return spark.createDataFrame(counts, "TABLE_NAME string, ROWS bigint")


def warehouse_apply_snapshot(spark: SparkSession, src: str, root: str | None = None) -> DataFrame:
    """Build the site dimension from all extracts but the newest, write it, then apply the newest
    extract to the written state: changed and vanished versions close, new versions open with keys
    above the previous maximum, other keys never change. The result equals a full build."""
    state = _apply_newest(spark, src, root, "customer_site_state", ["retailer_site", "customer_store"],
                          dims.site_dimension_state, dims.apply_site_extract)
    return dims.with_unknown_site(spark, dims.site_dimension_rows(spark, src, state))


def warehouse_apply_staff_snapshot(spark: SparkSession, src: str, root: str | None = None) -> DataFrame:
    """The same for sales representatives and the extracts of the two staff systems."""
    state = _apply_newest(spark, src, root, "sales_representative_state", ["sales_staff", "sales_representative"],
                          dims.rep_versions, dims.apply_rep_extract)
    return dims.rep_dimension(spark, state)


def _apply_newest(spark: SparkSession, src: str, root: str | None, name: str, tables: list[str],
                  build: Callable[..., DataFrame], apply: Callable[..., DataFrame]) -> DataFrame:
    """Publish a dimension's state before the newest extract of ``tables``, then the state after it."""
    store = VersionedStore(spark, root or new_run_dir(spark, "warehouse"))
    newest: dt.date = dims.extract_dates(spark, src, *tables).agg(F.max(SNAPSHOT)).first()[0]

    def put(state: DataFrame) -> DataFrame:
        run = store.new_run()
        path = store.write(state, name, run)
        store.publish(name, {name: path}, run)
        return store.load(path)

    return put(apply(spark, src, put(build(spark, src, newest)), newest))


#: Each warehouse table's key, its required columns, and its references to other tables.
KEYS = {"customer_site": "CUSTOMER_STORE_SK", "sales_representative": "SALES_REPRESENTATIVE_SK", "product": "PRODUCT_NUMBER",
        "date": "FULL_DATE", "order_details": "ORDER_CODE", "returned_item": "RETURN_CODE"}
REQUIRED = {"customer_site": ["VALID_FROM"], "sales_representative": ["VALID_FROM"],
            "order_details": ["PRODUCT_NUMBER", "ORDER_DATE", "QUANTITY", "TURNOVER"],
            "returned_item": ["PRODUCT_NUMBER", "RETURN_DATE", "RETURN_QUANTITY"]}
REFERENCES = [
    ("order_details", "CUSTOMER_STORE_SK", "customer_site"), ("order_details", "SALES_REPRESENTATIVE_SK", "sales_representative"),
    ("order_details", "PRODUCT_NUMBER", "product"), ("order_details", "ORDER_DATE", "date"),
    ("returned_item", "CUSTOMER_STORE_SK", "customer_site"), ("returned_item", "SALES_REPRESENTATIVE_SK", "sales_representative"),
    ("returned_item", "PRODUCT_NUMBER", "product"), ("returned_item", "RETURN_DATE", "date"),
    ("sales_target", "SALES_REPRESENTATIVE", "sales_representative"), ("sales_target", "PRODUCT_NUMBER", "product"),
    ("product_forecast", "PRODUCT_NUMBER", "product"), ("inventory_levels", "PRODUCT_NUMBER", "product")]


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """TABLE_NAME, COLUMN_NAME, RULE and VIOLATIONS for every constraint of the warehouse, zero
    included. ``key`` counts key values that are NULL or repeat, ``required`` NULLs, and
    ``references T`` the rows whose value is not in table T."""
    found = [
        checks.key_violations(tables[t], key).select(
            F.lit(t).alias("TABLE_NAME"), F.lit(key).alias("COLUMN_NAME"), F.lit("key").alias("RULE"), "VIOLATIONS")
        for t, key in KEYS.items()]
    found += [checks.null_counts(tables[t], columns, t).select("TABLE_NAME", "COLUMN_NAME", F.lit("required"), "N")
              for t, columns in REQUIRED.items()]
    found += [checks.orphan_summary(tables[t], t, column, tables[other], other, KEYS[other]).select(
        F.lit(t), F.lit(column), F.lit(f"references {other}"), "ORPHAN_ROWS") for t, column, other in REFERENCES]
    return reduce(DataFrame.union, found)


def warehouse_constraints(spark: SparkSession, src: str, root: str | None = None) -> DataFrame:
    """Build the warehouse and report how often its stored tables break each declared constraint."""
    root = root or new_run_dir(spark, "warehouse")
    warehouse_build(spark, src, root)
    store = VersionedStore(spark, root)
    return constraint_violations({name: store.load(path) for name, path in store.current().items()})
