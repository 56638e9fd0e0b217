"""Retailer and site reports: cohorts, churn, name variants, late rows, inactive sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwforge.functions.text import name_key
from dwforge.operators.lookup import lookup_as_of
from dwforge.operators.ordered import running
from dwforge.plans import sqltext as _sql
from dwforge.plans.base import dated_orders, site_attribute
from dwforge.plans.dimensions import site_versions
from dwforge.sources.tables import read_table


def _retailer_orders(spark: SparkSession, src: str) -> DataFrame:
    """Dated orders with their site's retailer (orders without one left out)."""
    sites = site_attribute(spark, src, "RETAILER_CODE", "CUSTOMER_CODE", "RETAILER_CODE").where(
        F.col("RETAILER_CODE").isNotNull()).withColumnRenamed("SITE_CODE", "RETAILER_SITE_CODE")
    o = dated_orders(spark, src, ["ORDER_NUMBER", "RETAILER_SITE_CODE"])
    return o.join(sites, "RETAILER_SITE_CODE")


def retailer_first_order_cohorts(spark: SparkSession, src: str) -> DataFrame:
    """Retailers per cohort (month of first order) still ordering N calendar months later. The
    orders are first reduced to distinct (retailer, month) pairs."""
    active = _retailer_orders(spark, src).select(
        "RETAILER_CODE", (F.col("ORDER_YEAR") * 12 + F.col("ORDER_MONTH") - 1).alias("_m")).distinct()
    first = active.groupBy("RETAILER_CODE").agg(F.min("_m").alias("_c"))
    j = active.join(first, "RETAILER_CODE")
    g = j.groupBy("_c", (F.col("_m") - F.col("_c")).alias("MONTHS_SINCE")).agg(F.count(F.lit(1)).alias("RETAILERS"))
    return g.select(F.floor(F.col("_c") / 12).cast("int").alias("COHORT_YEAR"), (F.col("_c") % 12 + 1).cast("int").alias("COHORT_MONTH"),
                    F.col("MONTHS_SINCE").cast("int"), "RETAILERS")


def retailer_churn_by_year(spark: SparkSession, src: str) -> DataFrame:
    """Per year from the first to the last order year: active, retained, new and lost retailers."""
    active = _retailer_orders(spark, src).select("RETAILER_CODE", F.col("ORDER_YEAR").alias("Y")).distinct()
    w = Window.partitionBy("RETAILER_CODE").orderBy("Y")
    a = active.select("RETAILER_CODE", "Y", F.lag("Y").over(w).alias("_prev"), F.lead("Y").over(w).alias("_next"),
                      F.min("Y").over(Window.partitionBy("RETAILER_CODE")).alias("_first"))
    per_year = a.groupBy("Y").agg(
        F.count(F.lit(1)).alias("ACTIVE"), F.count_if(F.col("_prev") == F.col("Y") - 1).alias("RETAINED"),
        F.count_if(F.col("_first") == F.col("Y")).alias("NEW"))
    lost = a.where(F.col("_next").isNull() | (F.col("_next") != F.col("Y") + 1)).groupBy((F.col("Y") + 1).alias("Y")).agg(
        F.count(F.lit(1)).alias("LOST"))
    years = active.agg(F.min("Y").alias("lo"), F.max("Y").alias("hi")).where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("Y"))
    j = years.join(per_year, "Y", "left").join(lost, "Y", "left")
    z = F.lit(0).cast("long")
    return j.select(F.col("Y").cast("int").alias("YEAR"), F.coalesce("ACTIVE", z).alias("ACTIVE"),
                    F.coalesce("RETAINED", z).alias("RETAINED"), F.coalesce("NEW", z).alias("NEW"),
                    F.coalesce("LOST", z).alias("LOST"))


def retailer_name_match(spark: SparkSession, src: str) -> DataFrame:
    """Retailer names on orders grouped by a normalised key per site. Orders are reduced to
    distinct (site, raw name) pairs first, so the Unicode helper runs once per distinct name."""
    h = read_table(spark, src, "order_header").where(F.col("RETAILER_NAME").isNotNull())
    raw = h.groupBy("RETAILER_SITE_CODE", "RETAILER_NAME").agg(F.count(F.lit(1)).alias("_n"))
    keyed = raw.withColumn("NAME_KEY", name_key(F.col("RETAILER_NAME")))
    return keyed.groupBy("RETAILER_SITE_CODE", "NAME_KEY").agg(
        F.count(F.lit(1)).alias("VARIANTS"), F.sum("_n").cast("long").alias("ORDERS"))


def late_arriving_orders(spark: SparkSession, src: str, days: int = 30) -> DataFrame:
    """Orders dated more than ``days`` before the latest date of any earlier-numbered order. The
    running maximum over the arrival order is a global ordered scan across range partitions."""
    o = dated_orders(spark, src, ["ORDER_NUMBER"]).select("ORDER_NUMBER", "ORDER_DATE")
    r = running(o, [F.col("ORDER_NUMBER").asc()], "ORDER_DATE", "MAX_EARLIER_DATE", how="max", include_current=False)
    late = F.datediff("MAX_EARLIER_DATE", "ORDER_DATE")
    return r.where(late > days).select("ORDER_NUMBER", "ORDER_DATE", "MAX_EARLIER_DATE", late.cast("int").alias("DAYS_LATE"))


def orders_at_inactive_sites(spark: SparkSession, src: str) -> DataFrame:
    """Orders placed at a site whose version valid on the order date is flagged inactive."""
    v = site_versions(spark, src).withColumn("VERSION_FOUND", F.lit(1))
    o = dated_orders(spark, src, ["ORDER_NUMBER", "RETAILER_SITE_CODE"]).select("ORDER_NUMBER", "RETAILER_SITE_CODE", "ORDER_DATE")
    j = lookup_as_of(o, "RETAILER_SITE_CODE", "ORDER_DATE", v, "SITE_CODE", "VERSION_FOUND",
                     extra=["ACTIVE_INDICATOR", "VALID_FROM"])
    return j.where(F.col("ACTIVE_INDICATOR") == "0").select("ORDER_NUMBER", "RETAILER_SITE_CODE", "ORDER_DATE", "VALID_FROM")


_RETAILER_ORDERS = f"""{_sql.DATED_ORDERS}, {_sql.SITE_RETAILER}, ro AS (
  SELECT o.ORDER_NUMBER, sr.RETAILER_CODE, o.ORDER_YEAR, o.ORDER_MONTH, o.ODATE
  FROM dated_orders_ok o JOIN site_retailer sr ON o.RETAILER_SITE_CODE = sr.SITE_CODE WHERE sr.RETAILER_CODE IS NOT NULL
)"""

RETAILER_FIRST_ORDER_COHORTS_SQL = f"""
WITH {_RETAILER_ORDERS}, a AS (SELECT DISTINCT RETAILER_CODE, ORDER_YEAR * 12 + ORDER_MONTH - 1 AS M FROM ro),
c AS (SELECT RETAILER_CODE, MIN(M) AS C FROM a GROUP BY 1)
SELECT CAST(c.C // 12 AS INTEGER) AS COHORT_YEAR, CAST(c.C % 12 + 1 AS INTEGER) AS COHORT_MONTH, CAST(a.M - c.C AS INTEGER) AS MONTHS_SINCE,
       COUNT(*) AS RETAILERS
FROM a JOIN c ON a.RETAILER_CODE = c.RETAILER_CODE GROUP BY 1, 2, 3
"""

RETAILER_CHURN_BY_YEAR_SQL = f"""
WITH {_RETAILER_ORDERS}, a AS (SELECT DISTINCT RETAILER_CODE, ORDER_YEAR AS Y FROM ro),
years AS (SELECT CAST(y AS INTEGER) AS Y FROM (SELECT MIN(Y) AS lo, MAX(Y) AS hi FROM a) b, range(b.lo, b.hi + 1) t(y))
SELECT y.Y AS YEAR,
  (SELECT COUNT(*) FROM a WHERE a.Y = y.Y) AS ACTIVE,
  (SELECT COUNT(*) FROM a WHERE a.Y = y.Y AND EXISTS (SELECT 1 FROM a p WHERE p.RETAILER_CODE = a.RETAILER_CODE AND p.Y = y.Y - 1)) AS RETAINED,
  (SELECT COUNT(*) FROM a WHERE a.Y = y.Y AND NOT EXISTS (SELECT 1 FROM a p WHERE p.RETAILER_CODE = a.RETAILER_CODE AND p.Y < y.Y)) AS NEW,
  (SELECT COUNT(*) FROM a WHERE a.Y = y.Y - 1 AND NOT EXISTS (SELECT 1 FROM a n WHERE n.RETAILER_CODE = a.RETAILER_CODE AND n.Y = y.Y)) AS LOST
FROM years y
"""

LATE_ARRIVING_ORDERS_SQL = f"""
WITH {_sql.DATED_ORDERS}, m AS (
  SELECT ORDER_NUMBER, ODATE, MAX(ODATE) OVER (ORDER BY ORDER_NUMBER ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS MX
  FROM dated_orders_ok
)
SELECT ORDER_NUMBER, ODATE AS ORDER_DATE, MX AS MAX_EARLIER_DATE, CAST(MX - ODATE AS INTEGER) AS DAYS_LATE FROM m WHERE MX - ODATE > 30
"""

ORDERS_AT_INACTIVE_SITES_SQL = f"""
WITH {_sql.DATED_ORDERS}, {_sql.SITE_VERSIONS}
SELECT o.ORDER_NUMBER, o.RETAILER_SITE_CODE, o.ODATE AS ORDER_DATE, v.VALID_FROM
FROM dated_orders_ok o JOIN site_versions v ON v.SITE_CODE = o.RETAILER_SITE_CODE AND v.VALID_FROM <= o.ODATE
  AND (v.VALID_TILL IS NULL OR o.ODATE < v.VALID_TILL)
WHERE v.ACTIVE_INDICATOR = '0'
"""
