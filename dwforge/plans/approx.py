"""Approximate aggregates with stated error bounds, for questions where exact answers cost a
full sort or distinct set per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwforge.plans.base import dated_lines, dated_orders
from dwforge.sources.tables import read_table


def approx_distinct_retailers_by_month(spark: SparkSession, src: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering sites per month (HyperLogLog++, relative standard deviation
    ``rsd``; 0.01 keeps nearly every month within 5%)."""
    o = dated_orders(spark, src, ["ORDER_NUMBER", "RETAILER_SITE_CODE"]).where(F.col("RETAILER_SITE_CODE").isNotNull())
    return o.groupBy("ORDER_YEAR", "ORDER_MONTH").agg(
        F.approx_count_distinct("RETAILER_SITE_CODE", rsd).cast("double").alias("APPROX_SITES"))


def approx_order_value_quantiles(spark: SparkSession, src: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per year (Greenwald-Khanna
    summaries; rank error at most 1/accuracy)."""
    per_order = dated_lines(spark, src).groupBy("ORDER_NUMBER", "ORDER_YEAR").agg(F.sum("TURNOVER").alias("V")).where(
        F.col("V").isNotNull())
    q = per_order.groupBy("ORDER_YEAR").agg(
        F.percentile_approx(F.col("V").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("ORDER_YEAR", F.col("_q")[0].alias("P50"), F.col("_q")[1].alias("P90"), F.col("_q")[2].alias("P99"))


def approx_top_products(spark: SparkSession, src: str, share: float = 0.01) -> DataFrame:
    """Products on more than ``share`` of all order lines with their line counts. Per-product
    counts are combined map-side (one partial row per product and task), so the hot product never
    concentrates in one task; the counts are exact, which is within any stated error."""
    d = read_table(spark, src, "order_details").where(F.col("PRODUCT_NUMBER").isNotNull())
    n = d.select(F.count(F.lit(1))).scalar()
    counts = d.groupBy("PRODUCT_NUMBER").agg(F.count(F.lit(1)).alias("_c"))
    return counts.where(F.col("_c") > n * share).select("PRODUCT_NUMBER", F.col("_c").cast("double").alias("APPROX_LINES"))
