"""Reports that compare the CSV feeds (targets, forecast, inventory) with actual orders.

Feed rows with an invalid integer cell are left out and exact repeated rows count once (see
``base.valid_feed``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwforge.functions.dates import parse_text_date
from dwforge.functions.money import TOTAL
from dwforge.plans import sqltext as _sql
from dwforge.plans.base import dated_lines, valid_feed
from dwforge.sources.tables import read_table


def target_attainment(spark: SparkSession, src: str) -> DataFrame:
    """Monthly target per staff member against the turnover of the orders they took."""
    t = valid_feed(spark, src, "sales_target").groupBy(
        F.col("SALES_STAFF_CODE"), F.col("SALES_YEAR").alias("YEAR"), F.col("SALES_PERIOD").alias("MONTH")).agg(
        F.sum("SALES_TARGET").cast("long").alias("TARGET"))
    a = dated_lines(spark, src, ["SALES_STAFF_CODE"]).where(F.col("SALES_STAFF_CODE").isNotNull()).groupBy(
        "SALES_STAFF_CODE", F.col("ORDER_YEAR").cast("long").alias("YEAR"), F.col("ORDER_MONTH").cast("long").alias("MONTH")).agg(
        F.sum("TURNOVER").cast(TOTAL).alias("ACTUAL"))
    j = t.join(a, ["SALES_STAFF_CODE", "YEAR", "MONTH"], "full_outer").where(F.col("SALES_STAFF_CODE").isNotNull())
    actual = F.coalesce(F.col("ACTUAL"), F.lit(0).cast(TOTAL))
    att = F.try_divide(actual.cast("double"), F.when(F.col("TARGET") != 0, F.col("TARGET")).cast("double"))
    return j.select("SALES_STAFF_CODE", "YEAR", "MONTH", "TARGET", actual.alias("ACTUAL"), att.alias("ATTAINMENT"))


def _units_by_product_month(spark: SparkSession, src: str) -> DataFrame:
    return dated_lines(spark, src).groupBy(
        "PRODUCT_NUMBER", F.col("ORDER_YEAR").cast("long").alias("YEAR"), F.col("ORDER_MONTH").cast("long").alias("MONTH")).agg(
        F.sum("QUANTITY").alias("_units"))


def forecast_accuracy(spark: SparkSession, src: str) -> DataFrame:
    """Forecast volume against units ordered per product and month, with error and APE."""
    f = valid_feed(spark, src, "product_forecast").groupBy("PRODUCT_NUMBER", "YEAR", "MONTH").agg(
        F.sum("EXPECTED_VOLUME").cast("long").alias("FORECAST"))
    j = f.join(_units_by_product_month(spark, src), ["PRODUCT_NUMBER", "YEAR", "MONTH"], "left")
    actual = F.coalesce(F.col("_units"), F.lit(0)).cast("long")
    j = j.withColumn("ACTUAL", actual).withColumn("ERROR", F.col("ACTUAL") - F.col("FORECAST"))
    ape = F.try_divide(F.abs(F.col("ERROR")).cast("double"), F.when(F.col("ACTUAL") != 0, F.col("ACTUAL")).cast("double"))
    return j.select("PRODUCT_NUMBER", "YEAR", "MONTH", "FORECAST", "ACTUAL", "ERROR", ape.alias("APE"))


def _stock(spark: SparkSession, src: str) -> DataFrame:
    return valid_feed(spark, src, "inventory_levels").groupBy(
        "PRODUCT_NUMBER", F.col("INVENTORY_YEAR").alias("YEAR"), F.col("INVENTORY_MONTH").alias("MONTH")).agg(
        F.sum("INVENTORY_COUNT").cast("long").alias("STOCK"))


def inventory_cover_months(spark: SparkSession, src: str) -> DataFrame:
    """Months of next month's forecast demand covered by each month-end stock level."""
    s = _stock(spark, src)
    f = valid_feed(spark, src, "product_forecast").groupBy("PRODUCT_NUMBER", "YEAR", "MONTH").agg(
        F.sum("EXPECTED_VOLUME").cast("long").alias("NEXT_FORECAST")).where(F.col("MONTH").between(1, 12))
    # the forecast of month m is the next forecast of month m - 1
    prev_year = F.when(F.col("MONTH") == 1, F.col("YEAR") - 1).otherwise(F.col("YEAR"))
    prev_month = F.when(F.col("MONTH") == 1, F.lit(12)).otherwise(F.col("MONTH") - 1)
    f = f.select("PRODUCT_NUMBER", prev_year.alias("YEAR"), prev_month.cast("long").alias("MONTH"), "NEXT_FORECAST")
    j = s.join(f, ["PRODUCT_NUMBER", "YEAR", "MONTH"], "left")
    cover = F.try_divide(F.col("STOCK").cast("double"), F.when(F.col("NEXT_FORECAST") != 0, F.col("NEXT_FORECAST")).cast("double"))
    return j.select("PRODUCT_NUMBER", "YEAR", "MONTH", "STOCK", "NEXT_FORECAST", cover.alias("COVER"))


def stockout_months(spark: SparkSession, src: str) -> DataFrame:
    """Product-months with month-end stock at or below zero although the product was ordered."""
    s = _stock(spark, src).where(F.col("STOCK") <= 0)
    u = _units_by_product_month(spark, src).where(F.col("_units") > 0)
    return s.join(u, ["PRODUCT_NUMBER", "YEAR", "MONTH"]).select(
        "PRODUCT_NUMBER", "YEAR", "MONTH", "STOCK", F.col("_units").cast("long").alias("UNITS_ORDERED"))


def month_counts(spark: SparkSession, src: str) -> DataFrame:
    """PRODUCT_NUMBER, YEAR, MONTH (1 to 12) and STOCK of every product-month with one count; where counts
    differ, none is known."""
    counts = valid_feed(spark, src, "inventory_levels").where(F.col("INVENTORY_MONTH").between(1, 12))
    return counts.groupBy("PRODUCT_NUMBER", F.col("INVENTORY_YEAR").alias("YEAR"), F.col("INVENTORY_MONTH").alias("MONTH")).agg(
        F.min("INVENTORY_COUNT").alias("STOCK"), F.max("INVENTORY_COUNT").alias("_most")).where("STOCK = _most").drop("_most")


def implied_stock_receipts(spark: SparkSession, src: str) -> DataFrame:
    """Units of each product that must have come into stock per month: what the stock grew by, plus what
    was sold, less what customers returned. Only for months whose preceding month was counted, too.

    Sales and returns are summed per product and month before they meet the counts, so a product with
    very many lines costs a partial sum per task."""
    key = ["PRODUCT_NUMBER", "YEAR", "MONTH"]
    months = Window.partitionBy("PRODUCT_NUMBER").orderBy("YEAR", "MONTH")  # as many rows as months counted
    before = month_counts(spark, src).select(*key, F.col("STOCK").alias("STOCK_END"), *(
        F.lag(c).over(months).alias(f"_{c}") for c in ("YEAR", "MONTH", "STOCK")))
    follows = F.when(F.col("MONTH") == 1, (F.col("_MONTH") == 12) & (F.col("_YEAR") < F.col("YEAR")) & (F.try_subtract("YEAR", "_YEAR") == 1)).otherwise(
        (F.col("_YEAR") == F.col("YEAR")) & (F.col("_MONTH") == F.col("MONTH") - 1))
    stock = before.where(follows).select(*key, F.col("_STOCK").alias("STOCK_START"), "STOCK_END")

    sold = _units_by_product_month(spark, src).withColumnRenamed("_units", "SOLD")
    returns = read_table(spark, src, "returned_item").select("ORDER_DETAIL_CODE", "RETURN_QUANTITY", parse_text_date("RETURN_DATE").alias("_d"))
    product = read_table(spark, src, "order_details").select("ORDER_DETAIL_CODE", "PRODUCT_NUMBER")
    returned = returns.where(F.col("_d").isNotNull()).join(product, "ORDER_DETAIL_CODE").groupBy(
        "PRODUCT_NUMBER", F.year("_d").cast("long").alias("YEAR"), F.month("_d").cast("long").alias("MONTH")).agg(F.sum("RETURN_QUANTITY").alias("RETURNED"))
    return stock.join(sold, key, "left").join(returned, key, "left").select(
        *key, "STOCK_START", "STOCK_END", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("SOLD", "RETURNED"))).withColumn(
        "RECEIVED", F.col("STOCK_END") - F.col("STOCK_START") + F.col("SOLD") - F.col("RETURNED"))


def stock_every_month(spark: SparkSession, src: str) -> DataFrame:
    """A stock figure for every product and calendar month from its first count to its last: the latest
    count so far, and how many months old it is.

    Each count stands for the months up to the next one, so gaps are filled by expanding a count to
    its months; no calendar is joined."""
    month = (F.col("YEAR") * 12 + F.col("MONTH") - 1).alias("_m")
    counts = month_counts(spark, src).where(F.col("YEAR").between(1, 9999)).select("PRODUCT_NUMBER", month, "STOCK")
    until = F.coalesce(F.lead("_m").over(Window.partitionBy("PRODUCT_NUMBER").orderBy("_m")) - 1, F.col("_m"))
    filled = counts.withColumn("_until", until).select("PRODUCT_NUMBER", "STOCK", "_m", F.explode(F.sequence("_m", "_until")).alias("_month"))
    return filled.select("PRODUCT_NUMBER", F.expr("_month div 12").alias("YEAR"), (F.col("_month") % 12 + 1).alias("MONTH"), "STOCK",
                         (F.col("_month") - F.col("_m")).alias("MONTHS_OLD"))


_TARGET_INTS = ["SALES_STAFF_CODE", "SALES_YEAR", "SALES_PERIOD", "PRODUCT_NUMBER", "SALES_TARGET", "RETAILER_CODE"]
_FORECAST_INTS = ["PRODUCT_NUMBER", "YEAR", "MONTH", "EXPECTED_VOLUME"]
_INVENTORY_INTS = ["INVENTORY_YEAR", "INVENTORY_MONTH", "PRODUCT_NUMBER", "INVENTORY_COUNT"]

TARGET_ATTAINMENT_SQL = f"""
WITH {_sql.DATED_LINES}, {_sql.valid_feed('sales_target', 'vt', _TARGET_INTS, ['RETAILER_NAME'])},
t AS (SELECT SALES_STAFF_CODE, SALES_YEAR AS YEAR, SALES_PERIOD AS MONTH, CAST(SUM(SALES_TARGET) AS BIGINT) AS TARGET FROM vt GROUP BY 1, 2, 3),
a AS (SELECT SALES_STAFF_CODE, CAST(ORDER_YEAR AS BIGINT) AS YEAR, CAST(ORDER_MONTH AS BIGINT) AS MONTH,
             CAST(SUM(TURNOVER) AS DECIMAL(25,2)) AS ACTUAL FROM dated_lines WHERE SALES_STAFF_CODE IS NOT NULL GROUP BY 1, 2, 3)
SELECT COALESCE(t.SALES_STAFF_CODE, a.SALES_STAFF_CODE) AS SALES_STAFF_CODE, COALESCE(t.YEAR, a.YEAR) AS YEAR,
       COALESCE(t.MONTH, a.MONTH) AS MONTH, t.TARGET, COALESCE(a.ACTUAL, CAST(0 AS DECIMAL(25,2))) AS ACTUAL,
       CASE WHEN t.TARGET IS NULL OR t.TARGET = 0 THEN NULL ELSE CAST(COALESCE(a.ACTUAL, 0) AS DOUBLE) / t.TARGET END AS ATTAINMENT
FROM t FULL OUTER JOIN a ON t.SALES_STAFF_CODE = a.SALES_STAFF_CODE AND t.YEAR = a.YEAR AND t.MONTH = a.MONTH
WHERE COALESCE(t.SALES_STAFF_CODE, a.SALES_STAFF_CODE) IS NOT NULL
"""

_UNITS = """u AS (SELECT PRODUCT_NUMBER, CAST(ORDER_YEAR AS BIGINT) AS YEAR, CAST(ORDER_MONTH AS BIGINT) AS MONTH, SUM(QUANTITY) AS UNITS
       FROM dated_lines GROUP BY 1, 2, 3)"""

FORECAST_ACCURACY_SQL = f"""
WITH {_sql.DATED_LINES}, {_sql.valid_feed('product_forecast', 'vf', _FORECAST_INTS)}, {_UNITS},
f AS (SELECT PRODUCT_NUMBER, YEAR, MONTH, CAST(SUM(EXPECTED_VOLUME) AS BIGINT) AS FORECAST FROM vf GROUP BY 1, 2, 3)
SELECT f.PRODUCT_NUMBER, f.YEAR, f.MONTH, f.FORECAST, CAST(COALESCE(u.UNITS, 0) AS BIGINT) AS ACTUAL,
       CAST(COALESCE(u.UNITS, 0) - f.FORECAST AS BIGINT) AS ERROR,
       CASE WHEN COALESCE(u.UNITS, 0) = 0 THEN NULL ELSE abs(CAST(COALESCE(u.UNITS, 0) - f.FORECAST AS DOUBLE)) / u.UNITS END AS APE
FROM f LEFT JOIN u ON f.PRODUCT_NUMBER = u.PRODUCT_NUMBER AND f.YEAR = u.YEAR AND f.MONTH = u.MONTH
"""

INVENTORY_COVER_MONTHS_SQL = f"""
WITH {_sql.valid_feed('inventory_levels', 'vi', _INVENTORY_INTS)}, {_sql.valid_feed('product_forecast', 'vf', _FORECAST_INTS)},
s AS (SELECT PRODUCT_NUMBER, INVENTORY_YEAR AS YEAR, INVENTORY_MONTH AS MONTH, CAST(SUM(INVENTORY_COUNT) AS BIGINT) AS STOCK FROM vi GROUP BY 1, 2, 3),
f AS (SELECT PRODUCT_NUMBER, YEAR, MONTH, CAST(SUM(EXPECTED_VOLUME) AS BIGINT) AS FC FROM vf GROUP BY 1, 2, 3)
SELECT s.PRODUCT_NUMBER, s.YEAR, s.MONTH, s.STOCK, f.FC AS NEXT_FORECAST,
       CASE WHEN f.FC IS NULL OR f.FC = 0 THEN NULL ELSE CAST(s.STOCK AS DOUBLE) / f.FC END AS COVER
FROM s LEFT JOIN f ON f.PRODUCT_NUMBER = s.PRODUCT_NUMBER
  AND f.YEAR = CASE WHEN s.MONTH = 12 THEN s.YEAR + 1 ELSE s.YEAR END
  AND f.MONTH = CASE WHEN s.MONTH = 12 THEN 1 ELSE s.MONTH + 1 END
"""

STOCKOUT_MONTHS_SQL = f"""
WITH {_sql.DATED_LINES}, {_sql.valid_feed('inventory_levels', 'vi', _INVENTORY_INTS)}, {_UNITS},
s AS (SELECT PRODUCT_NUMBER, INVENTORY_YEAR AS YEAR, INVENTORY_MONTH AS MONTH, CAST(SUM(INVENTORY_COUNT) AS BIGINT) AS STOCK FROM vi GROUP BY 1, 2, 3)
SELECT s.PRODUCT_NUMBER, s.YEAR, s.MONTH, s.STOCK, CAST(u.UNITS AS BIGINT) AS UNITS_ORDERED
FROM s JOIN u ON s.PRODUCT_NUMBER = u.PRODUCT_NUMBER AND s.YEAR = u.YEAR AND s.MONTH = u.MONTH
WHERE s.STOCK <= 0 AND u.UNITS > 0
"""

_MONTH_COUNTS = f"""{_sql.valid_feed('inventory_levels', 'vi', _INVENTORY_INTS, [])},
counts AS (
  SELECT PRODUCT_NUMBER, INVENTORY_YEAR AS YEAR, INVENTORY_MONTH AS MONTH, MIN(INVENTORY_COUNT) AS STOCK FROM vi
  WHERE INVENTORY_MONTH BETWEEN 1 AND 12 GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT INVENTORY_COUNT) = 1
)"""

IMPLIED_STOCK_RECEIPTS_SQL = f"""
WITH {_sql.DATED_LINES}, {_MONTH_COUNTS},
sold AS (SELECT PRODUCT_NUMBER, ORDER_YEAR AS Y, ORDER_MONTH AS M, SUM(QUANTITY) AS N FROM dated_lines GROUP BY 1, 2, 3),
returned AS (
  SELECT d.PRODUCT_NUMBER, year({_sql.text_date('r.RETURN_DATE')}) AS Y, month({_sql.text_date('r.RETURN_DATE')}) AS M, SUM(r.RETURN_QUANTITY) AS N
  FROM returned_item r JOIN order_details d ON d.ORDER_DETAIL_CODE = r.ORDER_DETAIL_CODE GROUP BY 1, 2, 3
)
SELECT c.PRODUCT_NUMBER, c.YEAR, c.MONTH, p.STOCK AS STOCK_START, c.STOCK AS STOCK_END, CAST(COALESCE(s.N, 0) AS BIGINT) AS SOLD,
       CAST(COALESCE(r.N, 0) AS BIGINT) AS RETURNED, CAST(c.STOCK - p.STOCK + COALESCE(s.N, 0) - COALESCE(r.N, 0) AS BIGINT) AS RECEIVED
FROM counts c JOIN counts p ON p.PRODUCT_NUMBER = c.PRODUCT_NUMBER
  AND (p.YEAR = c.YEAR AND p.MONTH = c.MONTH - 1 OR p.YEAR = c.YEAR - 1 AND p.MONTH = 12 AND c.MONTH = 1)
LEFT JOIN sold s ON s.PRODUCT_NUMBER = c.PRODUCT_NUMBER AND s.Y = c.YEAR AND s.M = c.MONTH
LEFT JOIN returned r ON r.PRODUCT_NUMBER = c.PRODUCT_NUMBER AND r.Y = c.YEAR AND r.M = c.MONTH
"""

STOCK_EVERY_MONTH_SQL = f"""
WITH {_MONTH_COUNTS},
months AS (SELECT PRODUCT_NUMBER, YEAR * 12 + MONTH - 1 AS M, STOCK FROM counts WHERE YEAR BETWEEN 1 AND 9999),
spans AS (SELECT PRODUCT_NUMBER, MIN(M) AS F, MAX(M) AS L FROM months GROUP BY 1),
calendar AS (SELECT PRODUCT_NUMBER, unnest(range(F, L + 1)) AS M FROM spans)
SELECT c.PRODUCT_NUMBER, c.M // 12 AS YEAR, c.M % 12 + 1 AS MONTH, arg_max(m.STOCK, m.M) AS STOCK, c.M - MAX(m.M) AS MONTHS_OLD
FROM calendar c JOIN months m ON m.PRODUCT_NUMBER = c.PRODUCT_NUMBER AND m.M <= c.M GROUP BY 1, 2, 3, c.M
"""
