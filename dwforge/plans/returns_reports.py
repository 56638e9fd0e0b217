"""Reports on returned items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwforge.functions.dates import parse_text_date
from dwforge.plans import sqltext as _sql
from dwforge.plans.base import dated_orders
from dwforge.sources.tables import read_table


def return_rate_by_product(spark: SparkSession, src: str) -> DataFrame:
    """Units sold (lines with a product and a positive quantity), units returned against those
    lines (every return counts) and the return rate per product. Sold units need no join; only
    returned lines meet their returns, which are summed per line first."""
    lines = read_table(spark, src, "order_details").where(
        F.col("PRODUCT_NUMBER").isNotNull() & (F.col("QUANTITY") > 0)).select("ORDER_DETAIL_CODE", "PRODUCT_NUMBER", "QUANTITY")
    per_line = read_table(spark, src, "returned_item").where(F.col("ORDER_DETAIL_CODE").isNotNull()).groupBy(
        "ORDER_DETAIL_CODE").agg(F.sum("RETURN_QUANTITY").alias("_r"))
    returned = lines.join(per_line, "ORDER_DETAIL_CODE").groupBy("PRODUCT_NUMBER").agg(F.sum("_r").alias("_r"))
    g = lines.groupBy("PRODUCT_NUMBER").agg(F.sum("QUANTITY").alias("SOLD_UNITS")).join(returned, "PRODUCT_NUMBER", "left").select(
        "PRODUCT_NUMBER", "SOLD_UNITS", F.coalesce("_r", F.lit(0)).cast("long").alias("RETURNED_UNITS"))
    return g.select("PRODUCT_NUMBER", F.col("SOLD_UNITS").cast("long"), "RETURNED_UNITS",
                    (F.col("RETURNED_UNITS") / F.col("SOLD_UNITS")).cast("double").alias("RETURN_RATE"))


def returns_by_reason_month(spark: SparkSession, src: str) -> DataFrame:
    """Returns and returned units per reason and month of return (unparseable dates left out)."""
    r = read_table(spark, src, "returned_item").select(parse_text_date("RETURN_DATE").alias("D"), "RETURN_REASON_CODE",
                                                       "RETURN_QUANTITY").where(F.col("D").isNotNull())
    return r.groupBy(F.year("D").alias("RETURN_YEAR"), F.month("D").alias("RETURN_MONTH"), "RETURN_REASON_CODE").agg(
        F.count(F.lit(1)).alias("RETURNS"), F.sum("RETURN_QUANTITY").cast("long").alias("UNITS"))


def _days_to_return(spark: SparkSession, src: str) -> DataFrame:
    r = read_table(spark, src, "returned_item").select("RETURN_CODE", "ORDER_DETAIL_CODE", "RETURN_REASON_CODE",
                                                       parse_text_date("RETURN_DATE").alias("RD"))
    lines = read_table(spark, src, "order_details").select("ORDER_DETAIL_CODE", "ORDER_NUMBER")
    orders = dated_orders(spark, src, ["ORDER_NUMBER"]).select("ORDER_NUMBER", "ORDER_DATE")
    j = r.where(F.col("RD").isNotNull()).join(lines, "ORDER_DETAIL_CODE").join(orders, "ORDER_NUMBER")
    return j.select("RETURN_REASON_CODE", F.datediff("RD", "ORDER_DATE").alias("DAYS"))


def days_to_return_stats(spark: SparkSession, src: str) -> DataFrame:
    """Days from order to return per reason: count, min, max, mean and lower median. The median
    aggregate keeps one count per distinct day value, so its state stays small."""
    d = _days_to_return(spark, src)
    return d.groupBy("RETURN_REASON_CODE").agg(
        F.count(F.lit(1)).alias("N"), F.min("DAYS").cast("int").alias("MIN_DAYS"), F.max("DAYS").cast("int").alias("MAX_DAYS"),
        F.avg("DAYS").cast("double").alias("AVG_DAYS"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY DAYS)").cast("int").alias("MEDIAN_DAYS"))


def return_anomalies(spark: SparkSession, src: str) -> DataFrame:
    """Returns that contradict their order line: unknown line, more units returned over all returns
    of the line than it holds, dated before the order or more than 365 days after it."""
    r = read_table(spark, src, "returned_item").select("RETURN_CODE", "ORDER_DETAIL_CODE", "RETURN_QUANTITY",
                                                       parse_text_date("RETURN_DATE").alias("RD"))
    lines = read_table(spark, src, "order_details").select("ORDER_DETAIL_CODE", "ORDER_NUMBER", "QUANTITY")
    hdr = read_table(spark, src, "order_header").select("ORDER_NUMBER", parse_text_date("ORDER_DATE").alias("OD"))
    per_line = r.where(F.col("ORDER_DETAIL_CODE").isNotNull()).groupBy("ORDER_DETAIL_CODE").agg(
        F.sum("RETURN_QUANTITY").alias("_returned"))
    # only returned lines matter: reduce the lines with a semi join before meeting the headers
    lines = lines.join(per_line.select("ORDER_DETAIL_CODE"), "ORDER_DETAIL_CODE", "left_semi")
    line_info = lines.join(hdr, "ORDER_NUMBER", "left").join(per_line, "ORDER_DETAIL_CODE", "left").select(
        "ORDER_DETAIL_CODE", "QUANTITY", "OD", "_returned", F.lit(True).alias("_known"))
    j = r.join(line_info, "ORDER_DETAIL_CODE", "left")
    unknown = F.col("ORDER_DETAIL_CODE").isNull() | F.col("_known").isNull()
    over = F.coalesce(F.col("_returned") > F.col("QUANTITY"), F.lit(False))
    before = F.coalesce(F.col("RD") < F.col("OD"), F.lit(False))
    over_year = F.coalesce(F.datediff("RD", "OD") > 365, F.lit(False))
    out = j.select("RETURN_CODE", unknown.alias("UNKNOWN_LINE"), over.alias("OVER_RETURNED"),
                   before.alias("BEFORE_ORDER"), over_year.alias("OVER_YEAR"))
    return out.where(F.col("UNKNOWN_LINE") | F.col("OVER_RETURNED") | F.col("BEFORE_ORDER") | F.col("OVER_YEAR"))


RETURN_RATE_BY_PRODUCT_SQL = """
WITH l AS (SELECT ORDER_DETAIL_CODE, PRODUCT_NUMBER, QUANTITY FROM order_details WHERE PRODUCT_NUMBER IS NOT NULL AND QUANTITY > 0),
s AS (SELECT PRODUCT_NUMBER, SUM(QUANTITY) AS SOLD FROM l GROUP BY 1),
r AS (SELECT l.PRODUCT_NUMBER, SUM(ri.RETURN_QUANTITY) AS RET FROM returned_item ri JOIN l ON ri.ORDER_DETAIL_CODE = l.ORDER_DETAIL_CODE GROUP BY 1)
SELECT s.PRODUCT_NUMBER, CAST(s.SOLD AS BIGINT) AS SOLD_UNITS, CAST(COALESCE(r.RET, 0) AS BIGINT) AS RETURNED_UNITS,
       CAST(COALESCE(r.RET, 0) AS DOUBLE) / s.SOLD AS RETURN_RATE
FROM s LEFT JOIN r ON s.PRODUCT_NUMBER = r.PRODUCT_NUMBER
"""

RETURNS_BY_REASON_MONTH_SQL = f"""
WITH r AS (SELECT {_sql.text_date('RETURN_DATE')} AS D, RETURN_REASON_CODE, RETURN_QUANTITY FROM returned_item)
SELECT CAST(year(D) AS INTEGER) AS RETURN_YEAR, CAST(month(D) AS INTEGER) AS RETURN_MONTH, RETURN_REASON_CODE,
       COUNT(*) AS RETURNS, CAST(SUM(RETURN_QUANTITY) AS BIGINT) AS UNITS
FROM r WHERE D IS NOT NULL GROUP BY 1, 2, 3
"""

DAYS_TO_RETURN_STATS_SQL = f"""
WITH {_sql.DATED_ORDERS}, d AS (
  SELECT ri.RETURN_REASON_CODE, CAST({_sql.text_date('ri.RETURN_DATE')} - o.ODATE AS INTEGER) AS DAYS
  FROM returned_item ri JOIN order_details l ON ri.ORDER_DETAIL_CODE = l.ORDER_DETAIL_CODE
  JOIN dated_orders_ok o ON l.ORDER_NUMBER = o.ORDER_NUMBER
  WHERE {_sql.text_date('ri.RETURN_DATE')} IS NOT NULL
), c AS (
  SELECT RETURN_REASON_CODE, DAYS, COUNT(*) OVER (PARTITION BY RETURN_REASON_CODE) AS N,
         COUNT(*) OVER (PARTITION BY RETURN_REASON_CODE ORDER BY DAYS RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS LE
  FROM d
)
SELECT RETURN_REASON_CODE, CAST(MAX(N) AS BIGINT) AS N, MIN(DAYS) AS MIN_DAYS, MAX(DAYS) AS MAX_DAYS, AVG(DAYS) AS AVG_DAYS,
       MIN(CASE WHEN LE * 2 >= N THEN DAYS END) AS MEDIAN_DAYS
FROM c GROUP BY 1
"""

RETURN_ANOMALIES_SQL = f"""
WITH r AS (SELECT RETURN_CODE, ORDER_DETAIL_CODE, RETURN_QUANTITY, {_sql.text_date('RETURN_DATE')} AS RD FROM returned_item),
tot AS (SELECT ORDER_DETAIL_CODE, SUM(RETURN_QUANTITY) AS T FROM returned_item WHERE ORDER_DETAIL_CODE IS NOT NULL GROUP BY 1),
l AS (SELECT d.ORDER_DETAIL_CODE, d.QUANTITY, {_sql.text_date('h.ORDER_DATE')} AS OD
      FROM order_details d LEFT JOIN order_header h ON d.ORDER_NUMBER = h.ORDER_NUMBER),
f AS (
  SELECT r.RETURN_CODE,
    (r.ORDER_DETAIL_CODE IS NULL OR r.ORDER_DETAIL_CODE NOT IN (SELECT ORDER_DETAIL_CODE FROM order_details WHERE ORDER_DETAIL_CODE IS NOT NULL)) AS UNKNOWN_LINE,
    COALESCE(tot.T > l.QUANTITY, FALSE) AS OVER_RETURNED,
    COALESCE(r.RD < l.OD, FALSE) AS BEFORE_ORDER,
    COALESCE(r.RD - l.OD > 365, FALSE) AS OVER_YEAR
  FROM r LEFT JOIN l ON r.ORDER_DETAIL_CODE = l.ORDER_DETAIL_CODE LEFT JOIN tot ON r.ORDER_DETAIL_CODE = tot.ORDER_DETAIL_CODE
)
SELECT * FROM f WHERE UNKNOWN_LINE OR OVER_RETURNED OR BEFORE_ORDER OR OVER_YEAR
"""
