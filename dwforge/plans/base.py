"""Inputs shared by many jobs, derived from the source tables.

* ``dated_orders``: order headers with the parsed order date.
* ``dated_lines``: order lines whose order exists and whose date parses, with the header fields,
  the order date's parts and the line measures.
* ``site_attribute``: per site, a value from the latest sales-system extract where it is non-NULL,
  else from the latest CRM extract where it is non-NULL.
* ``countries``: one row per country with its sales territory.
* ``valid_feed``: rows of a CSV feed whose integer cells are all valid, typed, repeated rows once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwforge.functions.cells import strict_long
from dwforge.functions.dates import parse_text_date
from dwforge.functions.money import turnover, profit
from dwforge.sources.tables import SNAPSHOT, read_table

HEADER_COLS = ["ORDER_NUMBER", "RETAILER_NAME", "RETAILER_SITE_CODE", "RETAILER_CONTACT_CODE",
               "SALES_STAFF_CODE", "SALES_BRANCH_CODE", "ORDER_DATE", "ORDER_METHOD_CODE"]

FEED_INTEGER_COLUMNS = {
    "sales_target": ["SALES_STAFF_CODE", "SALES_YEAR", "SALES_PERIOD", "PRODUCT_NUMBER", "SALES_TARGET", "RETAILER_CODE"],
    "inventory_levels": ["INVENTORY_YEAR", "INVENTORY_MONTH", "PRODUCT_NUMBER", "INVENTORY_COUNT"],
    "product_forecast": ["PRODUCT_NUMBER", "YEAR", "MONTH", "EXPECTED_VOLUME"],
}
FEED_COLUMNS = {
    "sales_target": ["SALES_STAFF_CODE", "SALES_YEAR", "SALES_PERIOD", "RETAILER_NAME", "PRODUCT_NUMBER",
                     "SALES_TARGET", "RETAILER_CODE"],
    "inventory_levels": FEED_INTEGER_COLUMNS["inventory_levels"],
    "product_forecast": FEED_INTEGER_COLUMNS["product_forecast"],
}
FEED_KEYS = {
    "sales_target": ["SALES_STAFF_CODE", "SALES_YEAR", "SALES_PERIOD", "PRODUCT_NUMBER", "RETAILER_CODE"],
    "inventory_levels": ["INVENTORY_YEAR", "INVENTORY_MONTH", "PRODUCT_NUMBER"],
    "product_forecast": ["PRODUCT_NUMBER", "YEAR", "MONTH"],
}


def dated_orders(spark: SparkSession, src: str, cols: list[str] | None = None) -> DataFrame:
    """Order headers whose ORDER_DATE parses, with ORDER_DATE as a DATE and ORDER_YEAR/MONTH."""
    h = read_table(spark, src, "order_header")
    keep = [c for c in (cols or HEADER_COLS) if c != "ORDER_DATE"]
    out = h.select(*keep, parse_text_date("ORDER_DATE").alias("ORDER_DATE")).where(F.col("ORDER_DATE").isNotNull())
    return out.withColumn("ORDER_YEAR", F.year("ORDER_DATE")).withColumn("ORDER_MONTH", F.month("ORDER_DATE"))


def dated_lines(spark: SparkSession, src: str, header_cols: list[str] | None = None) -> DataFrame:
    """Order lines joined to their dated header (inner join on the unique ORDER_NUMBER), with
    TURNOVER and PROFIT in exact decimals."""
    lines = read_table(spark, src, "order_details")
    hdr = dated_orders(spark, src, ["ORDER_NUMBER"] + list(header_cols or []))
    return lines.join(hdr, "ORDER_NUMBER").withColumn("TURNOVER", turnover()).withColumn("PROFIT", profit())


def site_attribute(spark: SparkSession, src: str, sales_col: str, crm_col: str, out: str) -> DataFrame:
    """SITE_CODE and ``out``: the value in the latest retailer_site extract where it is non-NULL,
    else the same in customer_store. One row per site known to either system."""
    rs = read_table(spark, src, "retailer_site").where(F.col(sales_col).isNotNull()).groupBy(
        F.col("RETAILER_SITE_CODE").alias("SITE_CODE")).agg(F.max_by(sales_col, SNAPSHOT).alias("_sales"))
    cs = read_table(spark, src, "customer_store").where(F.col(crm_col).isNotNull()).groupBy(
        F.col("CUSTOMER_SITE_CODE").alias("SITE_CODE")).agg(F.max_by(crm_col, SNAPSHOT).alias("_crm"))
    return rs.join(cs, "SITE_CODE", "full_outer").select("SITE_CODE", F.coalesce("_sales", "_crm").alias(out))


def countries(spark: SparkSession, src: str) -> DataFrame:
    """COUNTRY_CODE, COUNTRY, SALES_TERRITORY_CODE, TERRITORY_NAME_EN: nations with their region's
    name. Both tables have one row per country or territory, a fixed, small size."""
    n = read_table(spark, src, "nation")
    r = read_table(spark, src, "region")
    return n.join(F.broadcast(r), n.n_regionkey == r.r_regionkey, "left").select(
        n.n_nationkey.cast("long").alias("COUNTRY_CODE"), n.n_name.alias("COUNTRY"),
        n.n_regionkey.cast("long").alias("SALES_TERRITORY_CODE"), r.r_name.alias("TERRITORY_NAME_EN"))


def site_territory(spark: SparkSession, src: str) -> DataFrame:
    """SITE_CODE, COUNTRY, TERRITORY_NAME_EN of each site's current country."""
    sc = site_attribute(spark, src, "COUNTRY_CODE", "COUNTRY_CODE", "COUNTRY_CODE")
    c = countries(spark, src)
    return sc.join(F.broadcast(c), "COUNTRY_CODE", "left").select("SITE_CODE", "COUNTRY", "TERRITORY_NAME_EN")


def product_lines(spark: SparkSession, src: str) -> DataFrame:
    """PRODUCT_NUMBER and the PRODUCT_LINE_CODE of its type (NULL when unknown)."""
    p = read_table(spark, src, "product").select("PRODUCT_NUMBER", "PRODUCT_TYPE_CODE")
    t = read_table(spark, src, "product_type").select("PRODUCT_TYPE_CODE", "PRODUCT_LINE_CODE")
    return p.join(t, "PRODUCT_TYPE_CODE", "left").select("PRODUCT_NUMBER", "PRODUCT_LINE_CODE")


def valid_feed(spark: SparkSession, src: str, feed: str) -> DataFrame:
    """Rows of a CSV feed whose integer cells are all valid, typed as BIGINT (other text kept),
    with exact repeated rows counted once."""
    raw = read_table(spark, src, feed).select(*FEED_COLUMNS[feed]).distinct()
    ints = FEED_INTEGER_COLUMNS[feed]
    typed = raw.select(*[strict_long(c).alias(c) if c in ints else F.col(c) for c in FEED_COLUMNS[feed]])
    return typed.dropna(subset=ints)
