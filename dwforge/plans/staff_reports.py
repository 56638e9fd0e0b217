"""Sales staff reports: tenure at order time, management chains and team turnover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwforge.functions.dates import parse_text_date
from dwforge.functions.money import TOTAL
from dwforge.operators.hierarchy import walk_managers
from dwforge.plans import sqltext as _sql
from dwforge.plans.base import dated_lines, dated_orders
from dwforge.sources.tables import SNAPSHOT, latest_extract, read_table


def staff_tenure_at_order(spark: SparkSession, src: str) -> DataFrame:
    """Orders per staff member, orders dated before the hire date and mean tenure in days. The
    hire date is the one in the latest extract that holds a parseable one."""
    st = read_table(spark, src, "sales_staff").select("SALES_STAFF_CODE", SNAPSHOT, parse_text_date("DATE_HIRED").alias("H"))
    hired = st.where(F.col("H").isNotNull()).groupBy("SALES_STAFF_CODE").agg(F.max_by("H", SNAPSHOT).alias("HIRED"))
    o = dated_orders(spark, src, ["ORDER_NUMBER", "SALES_STAFF_CODE"]).groupBy("SALES_STAFF_CODE", "ORDER_DATE").agg(
        F.count(F.lit(1)).alias("_n"))
    j = o.join(hired, "SALES_STAFF_CODE")
    tenure = F.datediff("ORDER_DATE", "HIRED")
    return j.groupBy("SALES_STAFF_CODE").agg(
        F.sum("_n").cast("long").alias("ORDERS"),
        F.coalesce(F.sum(F.when(F.col("ORDER_DATE") < F.col("HIRED"), F.col("_n"))), F.lit(0)).cast("long").alias("BEFORE_HIRE"),
        (F.sum(tenure * F.col("_n")) / F.sum("_n")).cast("double").alias("AVG_TENURE_DAYS"))


def _latest_reps(spark: SparkSession, src: str) -> DataFrame:
    return latest_extract(read_table(spark, src, "sales_representative")).select("SALES_REPRESENTATIVE_CODE", "MANAGER_CODE")


def rep_management_chain(spark: SparkSession, src: str) -> DataFrame:
    """Each representative's walk up the latest hierarchy: depth, top, broken or cyclic end."""
    ends, _ = walk_managers(_latest_reps(spark, src), "SALES_REPRESENTATIVE_CODE", "MANAGER_CODE")
    return ends.select(F.col("START").alias("SALES_REPRESENTATIVE_CODE"), F.col("DEPTH").cast("int"),
                       F.col("TOP").alias("TOP_CODE"), "BROKEN", "CYCLE")


def manager_team_turnover(spark: SparkSession, src: str) -> DataFrame:
    """Turnover per year of each manager's whole team (the manager and everyone whose chain reaches
    them). Lines are first summed per staff member and year, then spread over the member's
    managers, so the fact table is joined once at (staff, year) grain."""
    _, steps = walk_managers(_latest_reps(spark, src), "SALES_REPRESENTATIVE_CODE", "MANAGER_CODE")
    members = steps.select(F.col("ANCESTOR").alias("MANAGER_CODE"), F.col("START").alias("MEMBER"))
    managers = members.select("MANAGER_CODE").distinct()
    team = members.unionByName(managers.select("MANAGER_CODE", F.col("MANAGER_CODE").alias("MEMBER"))).distinct()
    size = team.groupBy("MANAGER_CODE").agg(F.count(F.lit(1)).alias("TEAM_SIZE"))
    per_staff = dated_lines(spark, src, ["SALES_STAFF_CODE"]).where(F.col("SALES_STAFF_CODE").isNotNull()).groupBy(
        F.col("SALES_STAFF_CODE").alias("MEMBER"), "ORDER_YEAR").agg(F.sum("TURNOVER").alias("_t"))
    j = team.join(per_staff, "MEMBER").groupBy("MANAGER_CODE", "ORDER_YEAR").agg(F.sum("_t").cast(TOTAL).alias("TEAM_TURNOVER"))
    return j.join(size, "MANAGER_CODE").select("MANAGER_CODE", "ORDER_YEAR", F.col("TEAM_SIZE").cast("long"), "TEAM_TURNOVER")


STAFF_TENURE_AT_ORDER_SQL = f"""
WITH {_sql.DATED_ORDERS}, hired AS (
  SELECT SALES_STAFF_CODE, arg_max(H, SNAPSHOT_DATE) AS HIRED FROM (
    SELECT SALES_STAFF_CODE, SNAPSHOT_DATE, {_sql.text_date('DATE_HIRED')} AS H FROM sales_staff) WHERE H IS NOT NULL GROUP BY 1
)
SELECT o.SALES_STAFF_CODE, COUNT(*) AS ORDERS, COUNT(*) FILTER (WHERE o.ODATE < h.HIRED) AS BEFORE_HIRE,
       AVG(o.ODATE - h.HIRED) AS AVG_TENURE_DAYS
FROM dated_orders_ok o JOIN hired h ON o.SALES_STAFF_CODE = h.SALES_STAFF_CODE GROUP BY 1
"""

_CHAIN = """reps AS (SELECT DISTINCT SALES_REPRESENTATIVE_CODE AS C, MANAGER_CODE AS M FROM sales_representative
              WHERE SNAPSHOT_DATE = (SELECT MAX(SNAPSHOT_DATE) FROM sales_representative)),
walk AS (
  SELECT C AS START, C AS CUR, 0 AS DEPTH, [C] AS PATH, 'go' AS STATE FROM reps
  UNION ALL
  SELECT w.START, r2.C, w.DEPTH + 1, list_append(w.PATH, r2.C), 'go'
  FROM walk w JOIN reps r ON r.C = w.CUR JOIN reps r2 ON r2.C = r.M
  WHERE NOT list_contains(w.PATH, r2.C)
),
ends AS (
  SELECT w.START, w.DEPTH, w.CUR AS TOP, (r.M IS NOT NULL AND NOT EXISTS (SELECT 1 FROM reps x WHERE x.C = r.M)) AS BROKEN,
         (r.M IS NOT NULL AND list_contains(w.PATH, r.M)) AS CYCLE
  FROM walk w JOIN reps r ON r.C = w.CUR
  WHERE r.M IS NULL OR NOT EXISTS (SELECT 1 FROM reps x WHERE x.C = r.M) OR list_contains(w.PATH, r.M)
)"""

REP_MANAGEMENT_CHAIN_SQL = f"""
WITH RECURSIVE {_CHAIN}
SELECT START AS SALES_REPRESENTATIVE_CODE, CAST(DEPTH AS INTEGER) AS DEPTH, TOP AS TOP_CODE, BROKEN, CYCLE FROM ends
"""

MANAGER_TEAM_TURNOVER_SQL = f"""
WITH RECURSIVE {_CHAIN}, {_sql.DATED_LINES}, team AS (
  SELECT DISTINCT CUR AS MANAGER_CODE, START AS MEMBER FROM walk WHERE DEPTH > 0
  UNION SELECT DISTINCT CUR, CUR FROM walk WHERE DEPTH > 0
), size AS (SELECT MANAGER_CODE, COUNT(*) AS TEAM_SIZE FROM team GROUP BY 1)
SELECT t.MANAGER_CODE, l.ORDER_YEAR, s.TEAM_SIZE, CAST(SUM(l.TURNOVER) AS DECIMAL(25,2)) AS TEAM_TURNOVER
FROM team t JOIN dated_lines l ON l.SALES_STAFF_CODE = t.MEMBER JOIN size s ON s.MANAGER_CODE = t.MANAGER_CODE
GROUP BY t.MANAGER_CODE, l.ORDER_YEAR, s.TEAM_SIZE
"""
