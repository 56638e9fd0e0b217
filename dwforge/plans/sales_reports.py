"""Turnover reports over dated order lines.

Every report first aggregates the lines to the grain of the dimensions it needs (product, site,
staff, month), which Spark combines map-side before the shuffle, and only then joins the small
dimension tables. A hot product or site therefore costs one partial aggregate row per task, not
a skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwforge.functions.dates import parse_text_date
from dwforge.functions.money import TOTAL, cents, profit, turnover
from dwforge.operators.ordered import running
from dwforge.plans import sqltext as _sql
from dwforge.plans.base import dated_lines, dated_orders, product_lines, site_attribute, site_territory
from dwforge.sources.tables import read_table


def _sum_total(c: str) -> F.Column:
    return F.sum(c).cast(TOTAL)


def turnover_profit_by_territory_line_year(spark: SparkSession, src: str) -> DataFrame:
    """Turnover, profit and line count by the ordering site's sales territory, product line and
    order year. Unknown territory or line is a NULL group of its own."""
    sites = site_territory(spark, src).select(F.col("SITE_CODE").alias("RETAILER_SITE_CODE"), "TERRITORY_NAME_EN")
    orders = dated_orders(spark, src, ["ORDER_NUMBER", "RETAILER_SITE_CODE"]).join(sites, "RETAILER_SITE_CODE", "left").select(
        "ORDER_NUMBER", "ORDER_YEAR", "TERRITORY_NAME_EN")
    lines = read_table(spark, src, "order_details").select("ORDER_NUMBER", "PRODUCT_NUMBER", turnover().alias("T"), profit().alias("P"))
    return lines.join(product_lines(spark, src), "PRODUCT_NUMBER", "left").join(orders, "ORDER_NUMBER").groupBy(
        "TERRITORY_NAME_EN", "PRODUCT_LINE_CODE", "ORDER_YEAR").agg(
        _sum_total("T").alias("TURNOVER"), _sum_total("P").alias("PROFIT"), F.count("*").alias("LINES"))


def _monthly_by_line(spark: SparkSession, src: str) -> DataFrame:
    pre = dated_lines(spark, src).groupBy("PRODUCT_NUMBER", "ORDER_YEAR", "ORDER_MONTH").agg(
        F.sum("TURNOVER").alias("T"), F.sum("QUANTITY").alias("U"), F.count(F.lit(1)).alias("L"))
    j = pre.join(product_lines(spark, src), "PRODUCT_NUMBER", "left")
    return j.groupBy("ORDER_YEAR", "ORDER_MONTH", "PRODUCT_LINE_CODE").agg(
        _sum_total("T").alias("TURNOVER"), F.sum("U").cast("long").alias("UNITS"), F.sum("L").cast("long").alias("LINES"))


def monthly_turnover_by_product_line(spark: SparkSession, src: str) -> DataFrame:
    """Turnover, units and lines per product line and calendar month of the order."""
    return _monthly_by_line(spark, src).select("ORDER_YEAR", "ORDER_MONTH", "PRODUCT_LINE_CODE", "TURNOVER", "UNITS", "LINES")


def turnover_rollup_territory_country_year(spark: SparkSession, src: str) -> DataFrame:
    """Turnover rolled up over territory, country and year. LEVEL 3 is the full grain, 2 drops the
    year, 1 keeps the territory only and 0 is the grand total; LEVEL tells a subtotal from a NULL
    group."""
    pre = dated_lines(spark, src, ["RETAILER_SITE_CODE"]).groupBy("RETAILER_SITE_CODE", "ORDER_YEAR").agg(
        F.sum("TURNOVER").alias("T"))
    sites = site_territory(spark, src).withColumnRenamed("SITE_CODE", "RETAILER_SITE_CODE")
    j = pre.join(sites, "RETAILER_SITE_CODE", "left")
    r = j.rollup("TERRITORY_NAME_EN", "COUNTRY", "ORDER_YEAR").agg(_sum_total("T").alias("TURNOVER"), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, 3).when(F.col("_g") == 1, 2).when(F.col("_g") == 3, 1).otherwise(0)
    return r.select(level.cast("int").alias("LEVEL"), "TERRITORY_NAME_EN", "COUNTRY", "ORDER_YEAR", "TURNOVER")


def ytd_running_turnover(spark: SparkSession, src: str) -> DataFrame:
    """Monthly turnover per product line with its year-to-date running total. The window holds
    at most twelve rows (one line, one year)."""
    m = _monthly_by_line(spark, src)
    w = Window.partitionBy("PRODUCT_LINE_CODE", "ORDER_YEAR").orderBy("ORDER_MONTH").rowsBetween(Window.unboundedPreceding, 0)
    return m.select("PRODUCT_LINE_CODE", "ORDER_YEAR", "ORDER_MONTH", F.col("TURNOVER").alias("MONTH_TURNOVER"),
                    F.sum("TURNOVER").over(w).cast(TOTAL).alias("YTD_TURNOVER"))


def month_over_month_growth(spark: SparkSession, src: str) -> DataFrame:
    """Turnover per calendar month with the previous calendar month's turnover and the relative
    growth. The window holds one row per month."""
    m = dated_lines(spark, src).groupBy("ORDER_YEAR", "ORDER_MONTH").agg(_sum_total("TURNOVER").alias("TURNOVER"))
    m = m.withColumn("_m", F.col("ORDER_YEAR") * 12 + F.col("ORDER_MONTH") - 1)
    w = Window.orderBy("_m")
    j = m.withColumn("PREV_TURNOVER", F.when(F.lag("_m").over(w) == F.col("_m") - 1, F.lag("TURNOVER").over(w)))
    growth = F.try_divide((F.col("TURNOVER") - F.col("PREV_TURNOVER")).cast("double"),
                          F.when(F.col("PREV_TURNOVER") != 0, F.col("PREV_TURNOVER")).cast("double"))
    return j.select("ORDER_YEAR", "ORDER_MONTH", "TURNOVER", "PREV_TURNOVER", growth.alias("GROWTH"))


def top_products_by_turnover(spark: SparkSession, src: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest turnover per order year (ties by product number).
    Spark's window group limit keeps only the top rows per task before the shuffle."""
    p = dated_lines(spark, src).where(F.col("PRODUCT_NUMBER").isNotNull()).groupBy("ORDER_YEAR", "PRODUCT_NUMBER").agg(
        _sum_total("TURNOVER").alias("TURNOVER"))
    w = Window.partitionBy("ORDER_YEAR").orderBy(F.col("TURNOVER").desc_nulls_last(), F.col("PRODUCT_NUMBER").asc())
    return p.withColumn("RANK", F.row_number().over(w)).where(F.col("RANK") <= k).select(
        "ORDER_YEAR", "RANK", "PRODUCT_NUMBER", "TURNOVER")


def _site_retailer(spark: SparkSession, src: str) -> DataFrame:
    return site_attribute(spark, src, "RETAILER_CODE", "CUSTOMER_CODE", "RETAILER_CODE").where(
        F.col("RETAILER_CODE").isNotNull())


def top_retailers_per_year(spark: SparkSession, src: str, k: int = 5) -> DataFrame:
    """The ``k`` retailers with the highest turnover per order year, with their order count. An
    order has one site, so distinct orders per site and year add up to distinct orders per
    retailer."""
    pre = dated_lines(spark, src, ["RETAILER_SITE_CODE"]).groupBy("RETAILER_SITE_CODE", "ORDER_YEAR").agg(
        F.sum("TURNOVER").alias("T"), F.count_distinct("ORDER_NUMBER").alias("O"))
    sites = _site_retailer(spark, src).withColumnRenamed("SITE_CODE", "RETAILER_SITE_CODE")
    r = pre.join(sites, "RETAILER_SITE_CODE").groupBy("RETAILER_CODE", "ORDER_YEAR").agg(
        _sum_total("T").alias("TURNOVER"), F.sum("O").cast("long").alias("ORDERS"))
    w = Window.partitionBy("ORDER_YEAR").orderBy(F.col("TURNOVER").desc_nulls_last(), F.col("RETAILER_CODE").asc())
    return r.withColumn("RANK", F.row_number().over(w)).where(F.col("RANK") <= k).select(
        "ORDER_YEAR", "RANK", "RETAILER_CODE", "TURNOVER", "ORDERS")


def rep_rank_within_branch(spark: SparkSession, src: str) -> DataFrame:
    """Sales staff ranked by turnover within branch and year (NULL turnover last, tied)."""
    l = dated_lines(spark, src, ["SALES_BRANCH_CODE", "SALES_STAFF_CODE"]).where(
        F.col("SALES_BRANCH_CODE").isNotNull() & F.col("SALES_STAFF_CODE").isNotNull())
    g = l.groupBy("SALES_BRANCH_CODE", "ORDER_YEAR", "SALES_STAFF_CODE").agg(_sum_total("TURNOVER").alias("TURNOVER"))
    w = Window.partitionBy("SALES_BRANCH_CODE", "ORDER_YEAR").orderBy(F.col("TURNOVER").desc_nulls_last())
    return g.withColumn("RANK", F.rank().over(w).cast("int"))


def branch_quarter_turnover(spark: SparkSession, src: str) -> DataFrame:
    """Turnover and distinct orders per header branch and calendar quarter."""
    l = dated_lines(spark, src, ["SALES_BRANCH_CODE"]).withColumn("QUARTER", F.quarter("ORDER_DATE"))
    return l.groupBy("SALES_BRANCH_CODE", "ORDER_YEAR", "QUARTER").agg(
        _sum_total("TURNOVER").alias("TURNOVER"), F.count_distinct("ORDER_NUMBER").alias("ORDERS"))


def order_method_share(spark: SparkSession, src: str) -> DataFrame:
    """Share of the year's dated orders placed through each order method."""
    g = dated_orders(spark, src, ["ORDER_NUMBER", "ORDER_METHOD_CODE"]).groupBy("ORDER_YEAR", "ORDER_METHOD_CODE").agg(
        F.count(F.lit(1)).alias("ORDERS"))
    total = F.sum("ORDERS").over(Window.partitionBy("ORDER_YEAR"))
    return g.select("ORDER_YEAR", "ORDER_METHOD_CODE", "ORDERS", (F.col("ORDERS") / total).cast("double").alias("SHARE"))


def discount_bands(spark: SparkSession, src: str) -> DataFrame:
    """Lines and turnover per 5% band of granted discount (exact, before any rounding)."""
    d = read_table(spark, src, "order_details")
    p = cents("UNIT_PRICE")
    exact = F.try_divide(p - cents("UNIT_SALE_PRICE"), F.when(p != 0, p))
    band = (F.floor(exact * 20) / 20).try_cast("decimal(5,2)")
    return d.select(band.alias("BAND_LOW"), turnover().alias("T")).groupBy("BAND_LOW").agg(
        F.count(F.lit(1)).alias("LINES"), _sum_total("T").alias("TURNOVER"))


def lines_per_order_histogram(spark: SparkSession, src: str) -> DataFrame:
    """Orders per number of lines, orders without lines included."""
    h = read_table(spark, src, "order_header").select("ORDER_NUMBER")
    per_order = read_table(spark, src, "order_details").groupBy("ORDER_NUMBER").agg(F.count(F.lit(1)).alias("_n"))
    j = h.join(per_order, "ORDER_NUMBER", "left").select(F.coalesce("_n", F.lit(0)).cast("long").alias("LINES"))
    return j.groupBy("LINES").agg(F.count(F.lit(1)).alias("ORDERS"))


def abc_product_classes(spark: SparkSession, src: str) -> DataFrame:
    """Products classed A (cumulative turnover share up to 80%), B (up to 95%) or C. The running
    share is a global ordered scan over range partitions, not a single-task window."""
    p = dated_lines(spark, src).where(F.col("PRODUCT_NUMBER").isNotNull()).groupBy("PRODUCT_NUMBER").agg(
        F.coalesce(F.sum("TURNOVER"), F.lit(0)).cast(TOTAL).alias("TURNOVER"))
    total = p.select(F.sum("TURNOVER")).scalar()
    ran = running(p, [F.col("TURNOVER").desc(), F.col("PRODUCT_NUMBER").asc()], "TURNOVER", "_cum")
    share = F.try_divide(F.col("_cum").cast("double"), F.when(total != 0, total).cast("double"))
    out = ran.withColumn("CUM_SHARE", share)
    cls = F.when(F.col("CUM_SHARE") <= 0.80, "A").when(F.col("CUM_SHARE") <= 0.95, "B").otherwise("C")
    return out.select("PRODUCT_NUMBER", "TURNOVER", "CUM_SHARE", cls.alias("CLASS"))


def product_pair_counts(spark: SparkSession, src: str, min_orders: int = 20) -> DataFrame:
    """Unordered product pairs held together by at least ``min_orders`` orders, with support.

    A pair can only reach the threshold if both products do, so products below it are dropped
    before the pairs of an order are formed (Apriori pruning); pairs are formed within one order
    by an equi-join on the order number, so their number is bounded by each order's size."""
    d = read_table(spark, src, "order_details").select("ORDER_NUMBER", "PRODUCT_NUMBER")
    n_orders = d.select(F.count_distinct("ORDER_NUMBER")).scalar()
    op = d.dropna().distinct()
    frequent = op.groupBy("PRODUCT_NUMBER").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_orders)
    kept = op.join(frequent.select("PRODUCT_NUMBER"), "PRODUCT_NUMBER", "left_semi")
    a = kept.select("ORDER_NUMBER", F.col("PRODUCT_NUMBER").alias("PRODUCT_A"))
    b = kept.select("ORDER_NUMBER", F.col("PRODUCT_NUMBER").alias("PRODUCT_B"))
    pairs = a.join(b, "ORDER_NUMBER").where(F.col("PRODUCT_A") < F.col("PRODUCT_B"))
    g = pairs.groupBy("PRODUCT_A", "PRODUCT_B").agg(F.count(F.lit(1)).alias("ORDERS")).where(F.col("ORDERS") >= min_orders)
    return g.select("PRODUCT_A", "PRODUCT_B", "ORDERS", (F.col("ORDERS") / n_orders).cast("double").alias("SUPPORT"))


TURNOVER_PROFIT_BY_TERRITORY_LINE_YEAR_SQL = f"""
WITH {_sql.DATED_LINES}, {_sql.SITE_COUNTRY}, {_sql.PRODUCT_LINES}
SELECT st.TERRITORY_NAME_EN, pl.PRODUCT_LINE_CODE, l.ORDER_YEAR,
       CAST(SUM(l.TURNOVER) AS DECIMAL(25,2)) AS TURNOVER, CAST(SUM(l.PROFIT) AS DECIMAL(25,2)) AS PROFIT,
       COUNT(*) AS LINES
FROM dated_lines l LEFT JOIN product_lines pl ON l.PRODUCT_NUMBER = pl.PRODUCT_NUMBER
LEFT JOIN site_territory st ON l.RETAILER_SITE_CODE = st.SITE_CODE
GROUP BY 1, 2, 3
"""


def product_launch_to_first_sale(spark: SparkSession, src: str) -> DataFrame:
    """Per product: parsed introduction date, first order date, days between, and lines ordered
    before the introduction. Lines are reduced to (product, order date) counts first."""
    per_day = dated_lines(spark, src).groupBy("PRODUCT_NUMBER", "ORDER_DATE").agg(F.count(F.lit(1)).alias("_n"))
    p = read_table(spark, src, "product").select("PRODUCT_NUMBER", parse_text_date("INTRODUCTION_DATE").alias("INTRODUCTION_DATE"))
    j = p.join(per_day, "PRODUCT_NUMBER", "left")
    g = j.groupBy("PRODUCT_NUMBER", "INTRODUCTION_DATE").agg(
        F.min("ORDER_DATE").alias("FIRST_ORDER_DATE"),
        F.coalesce(F.sum(F.when(F.col("ORDER_DATE") < F.col("INTRODUCTION_DATE"), F.col("_n"))), F.lit(0)).cast("long").alias(
            "LINES_BEFORE_INTRO"))
    return g.select("PRODUCT_NUMBER", "INTRODUCTION_DATE", "FIRST_ORDER_DATE",
                    F.datediff("FIRST_ORDER_DATE", "INTRODUCTION_DATE").cast("int").alias("DAYS_TO_FIRST"), "LINES_BEFORE_INTRO")


MONTHLY_TURNOVER_BY_PRODUCT_LINE_SQL = f"""
WITH {_sql.DATED_LINES}, {_sql.PRODUCT_LINES}
SELECT l.ORDER_YEAR, l.ORDER_MONTH, pl.PRODUCT_LINE_CODE, CAST(SUM(l.TURNOVER) AS DECIMAL(25,2)) AS TURNOVER,
       CAST(SUM(l.QUANTITY) AS BIGINT) AS UNITS, COUNT(*) AS LINES
FROM dated_lines l LEFT JOIN product_lines pl ON l.PRODUCT_NUMBER = pl.PRODUCT_NUMBER
GROUP BY 1, 2, 3
"""

TURNOVER_ROLLUP_TERRITORY_COUNTRY_YEAR_SQL = f"""
WITH {_sql.DATED_LINES}, {_sql.SITE_COUNTRY}
SELECT CAST(3 - GROUPING(st.TERRITORY_NAME_EN) - GROUPING(st.COUNTRY) - GROUPING(l.ORDER_YEAR) AS INTEGER) AS LEVEL,
       st.TERRITORY_NAME_EN, st.COUNTRY, l.ORDER_YEAR, CAST(SUM(l.TURNOVER) AS DECIMAL(25,2)) AS TURNOVER
FROM dated_lines l LEFT JOIN site_territory st ON l.RETAILER_SITE_CODE = st.SITE_CODE
GROUP BY ROLLUP (st.TERRITORY_NAME_EN, st.COUNTRY, l.ORDER_YEAR)
"""

YTD_RUNNING_TURNOVER_SQL = f"""
WITH {_sql.DATED_LINES}, {_sql.PRODUCT_LINES}, m AS (
  SELECT pl.PRODUCT_LINE_CODE, l.ORDER_YEAR, l.ORDER_MONTH, CAST(SUM(l.TURNOVER) AS DECIMAL(25,2)) AS MONTH_TURNOVER
  FROM dated_lines l LEFT JOIN product_lines pl ON l.PRODUCT_NUMBER = pl.PRODUCT_NUMBER GROUP BY 1, 2, 3
)
SELECT a.PRODUCT_LINE_CODE, a.ORDER_YEAR, a.ORDER_MONTH, a.MONTH_TURNOVER,
  (SELECT CAST(SUM(b.MONTH_TURNOVER) AS DECIMAL(25,2)) FROM m b WHERE b.PRODUCT_LINE_CODE IS NOT DISTINCT FROM a.PRODUCT_LINE_CODE
     AND b.ORDER_YEAR = a.ORDER_YEAR AND b.ORDER_MONTH <= a.ORDER_MONTH) AS YTD_TURNOVER
FROM m a
"""

MONTH_OVER_MONTH_GROWTH_SQL = f"""
WITH {_sql.DATED_LINES}, m AS (
  SELECT ORDER_YEAR, ORDER_MONTH, CAST(SUM(TURNOVER) AS DECIMAL(25,2)) AS TURNOVER FROM dated_lines GROUP BY 1, 2
)
SELECT a.ORDER_YEAR, a.ORDER_MONTH, a.TURNOVER, b.TURNOVER AS PREV_TURNOVER,
  CASE WHEN b.TURNOVER IS NULL OR b.TURNOVER = 0 THEN NULL
       ELSE CAST(a.TURNOVER - b.TURNOVER AS DOUBLE) / CAST(b.TURNOVER AS DOUBLE) END AS GROWTH
FROM m a LEFT JOIN m b ON b.ORDER_YEAR * 12 + b.ORDER_MONTH + 1 = a.ORDER_YEAR * 12 + a.ORDER_MONTH
"""

TOP_PRODUCTS_BY_TURNOVER_SQL = f"""
WITH {_sql.DATED_LINES}, p AS (
  SELECT ORDER_YEAR, PRODUCT_NUMBER, CAST(SUM(TURNOVER) AS DECIMAL(25,2)) AS TURNOVER
  FROM dated_lines WHERE PRODUCT_NUMBER IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY ORDER_YEAR ORDER BY TURNOVER DESC NULLS LAST, PRODUCT_NUMBER) AS INTEGER) AS RANK FROM p
)
SELECT ORDER_YEAR, RANK, PRODUCT_NUMBER, TURNOVER FROM r WHERE RANK <= 10
"""

TOP_RETAILERS_PER_YEAR_SQL = f"""
WITH {_sql.DATED_LINES}, {_sql.SITE_RETAILER}, g AS (
  SELECT sr.RETAILER_CODE, l.ORDER_YEAR, CAST(SUM(l.TURNOVER) AS DECIMAL(25,2)) AS TURNOVER, COUNT(DISTINCT l.ORDER_NUMBER) AS ORDERS
  FROM dated_lines l JOIN site_retailer sr ON l.RETAILER_SITE_CODE = sr.SITE_CODE WHERE sr.RETAILER_CODE IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY ORDER_YEAR ORDER BY TURNOVER DESC NULLS LAST, RETAILER_CODE) AS INTEGER) AS RANK FROM g
)
SELECT ORDER_YEAR, RANK, RETAILER_CODE, TURNOVER, ORDERS FROM r WHERE RANK <= 5
"""

REP_RANK_WITHIN_BRANCH_SQL = f"""
WITH {_sql.DATED_LINES}, g AS (
  SELECT SALES_BRANCH_CODE, ORDER_YEAR, SALES_STAFF_CODE, CAST(SUM(TURNOVER) AS DECIMAL(25,2)) AS TURNOVER
  FROM dated_lines WHERE SALES_BRANCH_CODE IS NOT NULL AND SALES_STAFF_CODE IS NOT NULL GROUP BY 1, 2, 3
)
SELECT a.*, CAST(1 + (SELECT COUNT(*) FROM g b WHERE b.SALES_BRANCH_CODE = a.SALES_BRANCH_CODE AND b.ORDER_YEAR = a.ORDER_YEAR
    AND b.TURNOVER IS NOT NULL AND (a.TURNOVER IS NULL OR b.TURNOVER > a.TURNOVER)) AS INTEGER) AS RANK
FROM g a
"""

BRANCH_QUARTER_TURNOVER_SQL = f"""
WITH {_sql.DATED_LINES}
SELECT SALES_BRANCH_CODE, ORDER_YEAR, CAST(quarter(ORDER_DATE_D) AS INTEGER) AS QUARTER,
       CAST(SUM(TURNOVER) AS DECIMAL(25,2)) AS TURNOVER, COUNT(DISTINCT ORDER_NUMBER) AS ORDERS
FROM dated_lines GROUP BY 1, 2, 3
"""

ORDER_METHOD_SHARE_SQL = f"""
WITH {_sql.DATED_ORDERS}, g AS (SELECT ORDER_YEAR, ORDER_METHOD_CODE, COUNT(*) AS ORDERS FROM dated_orders_ok GROUP BY 1, 2)
SELECT ORDER_YEAR, ORDER_METHOD_CODE, ORDERS, CAST(ORDERS AS DOUBLE) / SUM(ORDERS) OVER (PARTITION BY ORDER_YEAR) AS SHARE FROM g
"""

DISCOUNT_BANDS_SQL = f"""
WITH c AS (
  SELECT CAST({_sql.cents('UNIT_PRICE')} * 100 AS BIGINT) AS P, CAST({_sql.cents('UNIT_SALE_PRICE')} * 100 AS BIGINT) AS S,
         {_sql.turnover('QUANTITY', 'UNIT_SALE_PRICE')} AS T
  FROM order_details
)
SELECT CASE WHEN P IS NULL OR S IS NULL OR P = 0 THEN NULL
            ELSE CAST(floor(CAST((P - S) * 20 AS DOUBLE) / P) AS DECIMAL(5,0)) / 20 END::DECIMAL(5,2) AS BAND_LOW,
       COUNT(*) AS LINES, CAST(SUM(T) AS DECIMAL(25,2)) AS TURNOVER
FROM c GROUP BY 1
"""

LINES_PER_ORDER_HISTOGRAM_SQL = """
WITH n AS (SELECT (SELECT COUNT(*) FROM order_details d WHERE d.ORDER_NUMBER = h.ORDER_NUMBER) AS LINES FROM order_header h)
SELECT CAST(LINES AS BIGINT) AS LINES, COUNT(*) AS ORDERS FROM n GROUP BY 1
"""

ABC_PRODUCT_CLASSES_SQL = f"""
WITH {_sql.DATED_LINES}, p AS (
  SELECT PRODUCT_NUMBER, CAST(COALESCE(SUM(TURNOVER), 0) AS DECIMAL(25,2)) AS TURNOVER
  FROM dated_lines WHERE PRODUCT_NUMBER IS NOT NULL GROUP BY 1
), c AS (
  SELECT *, SUM(TURNOVER) OVER (ORDER BY TURNOVER DESC, PRODUCT_NUMBER ROWS UNBOUNDED PRECEDING) AS CUM,
         SUM(TURNOVER) OVER () AS TOT FROM p
)
SELECT PRODUCT_NUMBER, TURNOVER, CASE WHEN TOT = 0 THEN NULL ELSE CAST(CUM AS DOUBLE) / CAST(TOT AS DOUBLE) END AS CUM_SHARE,
  CASE WHEN CAST(CUM AS DOUBLE) / CAST(TOT AS DOUBLE) <= 0.80 THEN 'A' WHEN CAST(CUM AS DOUBLE) / CAST(TOT AS DOUBLE) <= 0.95 THEN 'B' ELSE 'C' END AS CLASS
FROM c
"""

PRODUCT_PAIR_COUNTS_SQL = """
WITH op AS (SELECT DISTINCT ORDER_NUMBER, PRODUCT_NUMBER FROM order_details WHERE ORDER_NUMBER IS NOT NULL AND PRODUCT_NUMBER IS NOT NULL),
pairs AS (SELECT a.PRODUCT_NUMBER AS PRODUCT_A, b.PRODUCT_NUMBER AS PRODUCT_B, COUNT(*) AS ORDERS
          FROM op a JOIN op b ON a.ORDER_NUMBER = b.ORDER_NUMBER AND a.PRODUCT_NUMBER < b.PRODUCT_NUMBER GROUP BY 1, 2)
SELECT PRODUCT_A, PRODUCT_B, ORDERS, CAST(ORDERS AS DOUBLE) / (SELECT COUNT(DISTINCT ORDER_NUMBER) FROM order_details) AS SUPPORT
FROM pairs WHERE ORDERS >= 20
"""

PRODUCT_LAUNCH_TO_FIRST_SALE_SQL = f"""
WITH {_sql.DATED_LINES}, p AS (SELECT PRODUCT_NUMBER, {_sql.text_date('INTRODUCTION_DATE')} AS INTRO FROM product)
SELECT p.PRODUCT_NUMBER, p.INTRO AS INTRODUCTION_DATE, MIN(l.ORDER_DATE_D) AS FIRST_ORDER_DATE,
  CAST(MIN(l.ORDER_DATE_D) - p.INTRO AS INTEGER) AS DAYS_TO_FIRST,
  CAST(COUNT(CASE WHEN l.ORDER_DATE_D < p.INTRO THEN 1 END) AS BIGINT) AS LINES_BEFORE_INTRO
FROM p LEFT JOIN dated_lines l ON l.PRODUCT_NUMBER = p.PRODUCT_NUMBER
GROUP BY p.PRODUCT_NUMBER, p.INTRO
"""
