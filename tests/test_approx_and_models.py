"""Approximate aggregates within their stated bounds; models beat their stated baselines."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from conftest import data_dir
from dwforge.plans import approx, models
from dwforge.plans.base import dated_lines, dated_orders
from dwforge.sources.tables import read_table


def test_distinct_sites_within_bounds(spark):
    src = data_dir("sf0.01")
    got = {(r.ORDER_YEAR, r.ORDER_MONTH): r.APPROX_SITES for r in approx.approx_distinct_retailers_by_month(spark, src).collect()}
    exact = dated_orders(spark, src, ["ORDER_NUMBER", "RETAILER_SITE_CODE"]).where(F.col("RETAILER_SITE_CODE").isNotNull()).groupBy(
        "ORDER_YEAR", "ORDER_MONTH").agg(F.count_distinct("RETAILER_SITE_CODE").alias("n"))
    errors = [abs(got[(r.ORDER_YEAR, r.ORDER_MONTH)] - r.n) / r.n for r in exact.collect()]
    assert len(errors) == len(got)
    assert max(errors) <= 0.15 and sum(e > 0.05 for e in errors) <= len(errors) / 20


def test_order_value_quantiles_within_rank_error(spark):
    src = data_dir("sf0.01")
    values = dated_lines(spark, src).groupBy("ORDER_NUMBER", "ORDER_YEAR").agg(F.sum("TURNOVER").alias("V")).where(F.col("V").isNotNull())
    by_year = {}
    for r in values.collect():
        by_year.setdefault(r.ORDER_YEAR, []).append(float(r.V))
    for r in approx.approx_order_value_quantiles(spark, src).collect():
        vals = sorted(by_year[r.ORDER_YEAR])
        n = len(vals)
        for q, v in [(0.5, r.P50), (0.9, r.P90), (0.99, r.P99)]:
            lo = vals[max(0, math.ceil((q - 0.01) * n) - 1)]
            hi = vals[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
            assert lo <= v <= hi


def test_top_products_bounds(spark):
    src = data_dir("sf0.01")
    d = read_table(spark, src, "order_details").where(F.col("PRODUCT_NUMBER").isNotNull())
    n = d.count()
    exact = {r.PRODUCT_NUMBER: r["count"] for r in d.groupBy("PRODUCT_NUMBER").count().collect()}
    got = {r.PRODUCT_NUMBER: r.APPROX_LINES for r in approx.approx_top_products(spark, src).collect()}
    assert all(p in got for p, c in exact.items() if c > 0.01 * n)
    assert all(exact[p] >= 0.005 * n and abs(v - exact[p]) <= 0.001 * n for p, v in got.items())


def test_demand_model_beats_last_year(spark):
    src = data_dir("sf0.01")
    pred = models.demand_forecast_model(spark, src)
    units = dated_lines(spark, src).where(F.col("QUANTITY") > 0).groupBy(
        "PRODUCT_NUMBER", F.col("ORDER_YEAR").alias("Y"), F.col("ORDER_MONTH").alias("MONTH")).agg(F.sum("QUANTITY").alias("U"))
    a24 = units.where("Y = 2024").select("PRODUCT_NUMBER", "MONTH", F.col("U").alias("A"))
    a23 = units.where("Y = 2023").select("PRODUCT_NUMBER", "MONTH", F.col("U").alias("B"))
    j = pred.join(a24, ["PRODUCT_NUMBER", "MONTH"], "left").join(a23, ["PRODUCT_NUMBER", "MONTH"], "left").fillna(0, ["A", "B"])
    r = j.agg(F.sum(F.abs(F.col("PREDICTED_UNITS") - F.col("A"))).alias("m"), F.sum(F.abs(F.col("B") - F.col("A"))).alias("b"),
              F.min("PREDICTED_UNITS").alias("lo"), F.count(F.lit(1)).alias("n")).first()
    products = read_table(spark, src, "product").select("PRODUCT_NUMBER").distinct().count()
    assert r.n == products * 12 and r.lo >= 0 and r.m <= r.b


def test_return_model_calibrated_and_no_worse_than_constant(spark):
    src = data_dir("sf0.01")
    scored = models.return_risk_model(spark, src)
    returned = read_table(spark, src, "returned_item").select("ORDER_DETAIL_CODE").distinct().withColumn("Y", F.lit(1.0))
    lines = dated_lines(spark, src).join(returned, "ORDER_DETAIL_CODE", "left").fillna(0.0, ["Y"])
    train_rate = lines.where(F.year("ORDER_DATE") < 2024).agg(F.avg("Y")).first()[0]
    test = lines.where(F.year("ORDER_DATE") == 2024).select("ORDER_DETAIL_CODE", "Y")
    j = test.join(scored, "ORDER_DETAIL_CODE")
    assert j.count() == test.count() == scored.count()
    eps = 1e-15
    p = F.least(F.greatest(F.col("RETURN_PROBABILITY"), F.lit(eps)), F.lit(1 - eps))
    c = F.lit(train_rate)
    r = j.agg(F.avg("RETURN_PROBABILITY").alias("mp"), F.avg("Y").alias("rate"),
              F.avg(-(F.col("Y") * F.log(p) + (1 - F.col("Y")) * F.log(1 - p))).alias("ll"),
              F.avg(-(F.col("Y") * F.log(c) + (1 - F.col("Y")) * F.log(1 - c))).alias("base")).first()
    assert abs(r.mp - r.rate) <= 0.2 * r.rate
    assert r.ll <= r.base * 1.01
