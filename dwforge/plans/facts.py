"""Warehouse facts.

Surrogate keys are looked up once per order header (4 to 5 times fewer rows than lines) and then
carried to the lines by the equi-join on ORDER_NUMBER. Every key is a dimension key or -1, so the
row count of each fact equals that of its staging table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwforge.functions.dates import parse_text_date
from dwforge.functions.money import MONEY, cents, line_measure_columns
from dwforge.operators.lookup import UNKNOWN_KEY, lookup_as_of
from dwforge.plans import sqltext as _sql
from dwforge.plans.base import valid_feed
from dwforge.plans.dimensions import dim_customer_site, dim_sales_representative, site_version_keys
from dwforge.sources.tables import read_table

ORDER_FACT_COLUMNS = ["ORDER_CODE", "PRODUCT_NUMBER", "RETAILER_NAME", "CUSTOMER_STORE_SK", "SALES_REPRESENTATIVE_SK",
                      "SALES_BRANCH_CODE", "ORDER_DATE", "ORDER_DAY", "ORDER_MONTH", "ORDER_YEAR", "ORDER_METHOD_CODE",
                      "MARGIN", "DISCOUNT", "TURNOVER", "PROFIT", "QUANTITY", "UNIT_COST", "UNIT_SALE_PRICE", "UNIT_PRICE"]
RETURN_FACT_COLUMNS = ["RETURN_CODE", "RETURN_DATE", "RETURN_DAY", "RETURN_MONTH", "RETURN_YEAR", "RETURN_REASON_CODE",
                       "RETURN_QUANTITY", "PRODUCT_IMAGE", "QUANTITY", "MARGIN", "DISCOUNT", "PROFIT", "TURNOVER", "UNIT_COST",
                       "UNIT_SALE_PRICE", "UNIT_PRICE", "CUSTOMER_STORE_SK", "ORDER_METHOD_CODE", "SALES_REPRESENTATIVE_SK",
                       "PRODUCT_NUMBER"]


def site_lookup_table(site_dim: DataFrame) -> DataFrame:
    """Site versions keyed by business code, from the customer-site dimension."""
    return site_dim.where(F.col("CUSTOMER_STORE_SK") != UNKNOWN_KEY).select(
        F.coalesce("PK_RETAILER_SITE", "PK_CUSTOMER_STORE").alias("SITE_CODE"), "CUSTOMER_STORE_SK", "VALID_FROM", "VALID_TILL")


def rep_lookup_table(rep_dim: DataFrame) -> DataFrame:
    return rep_dim.where(F.col("SALES_REPRESENTATIVE_SK") != UNKNOWN_KEY).select(
        "EMPLOYEE_CODE", "SALES_REPRESENTATIVE_SK", "VALID_FROM", "VALID_TILL")


def keyed_headers(headers: DataFrame, site_dim: DataFrame, rep_dim: DataFrame) -> DataFrame:
    """Order headers with the parsed date and the site and representative keys as of that date."""
    h = headers.select(
        "ORDER_NUMBER", "RETAILER_NAME", "RETAILER_SITE_CODE", "SALES_STAFF_CODE", "SALES_BRANCH_CODE",
        parse_text_date("ORDER_DATE").alias("ORDER_DATE"), "ORDER_METHOD_CODE")
    h = lookup_as_of(h, "RETAILER_SITE_CODE", "ORDER_DATE", site_lookup_table(site_dim), "SITE_CODE", "CUSTOMER_STORE_SK")
    h = lookup_as_of(h, "SALES_STAFF_CODE", "ORDER_DATE", rep_lookup_table(rep_dim), "EMPLOYEE_CODE", "SALES_REPRESENTATIVE_SK")
    return h


def fact_order_details(spark: SparkSession, src: str, site_dim: DataFrame | None = None,
                       rep_dim: DataFrame | None = None) -> DataFrame:
    """One row per order line with header fields, keys as of the order date, date parts and
    measures. A line without header keeps its measures with NULL header fields and keys -1."""
    return with_measures(keyed_order_lines(spark, src, site_dim, rep_dim))


def keyed_order_lines(spark: SparkSession, src: str, site_dim: DataFrame | None = None,
                      rep_dim: DataFrame | None = None) -> DataFrame:
    """The order fact before ``with_measures``."""
    if site_dim is None or rep_dim is None:
        # the two dimensions are independent jobs; build them together
        with ThreadPoolExecutor(max_workers=2) as pool:
            site_f = pool.submit(dim_customer_site, spark, src) if site_dim is None else None
            rep_f = pool.submit(dim_sales_representative, spark, src) if rep_dim is None else None
            site_dim = site_f.result() if site_f is not None else site_dim
            rep_dim = rep_f.result() if rep_f is not None else rep_dim
    return keyed_lines(read_table(spark, src, "order_details"), keyed_headers(read_table(spark, src, "order_header"), site_dim, rep_dim))


def order_fact_rows(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """The fact rows of order lines, given the keyed headers that may be theirs."""
    return with_measures(keyed_lines(lines, headers))


def with_cents(lines: DataFrame, more: list[str] = ()) -> DataFrame:
    """Order lines with their prices in cents, which take far less room in a shuffle than doubles."""
    return lines.select("ORDER_DETAIL_CODE", "ORDER_NUMBER", "PRODUCT_NUMBER", "QUANTITY",
                        *(cents(c).alias(c) for c in ("UNIT_COST", "UNIT_PRICE", "UNIT_SALE_PRICE")), *more)


def keyed_lines(lines: DataFrame, headers: DataFrame, more: list[str] = ()) -> DataFrame:
    """Order lines with the fields of their keyed headers, but without what ``with_measures`` derives.
    Columns named in ``more`` come along."""
    lines = with_cents(lines, [c for c in more if c in lines.columns])
    # lines without an order number match nothing; in the join they would all meet in one task
    j = lines.where(F.col("ORDER_NUMBER").isNotNull()).join(headers, "ORDER_NUMBER", "left").unionByName(
        lines.where(F.col("ORDER_NUMBER").isNull()), allowMissingColumns=True)
    unknown = F.lit(UNKNOWN_KEY).cast("long")
    return j.select(
        F.col("ORDER_DETAIL_CODE").alias("ORDER_CODE"), "PRODUCT_NUMBER", "RETAILER_NAME",
        F.coalesce("CUSTOMER_STORE_SK", unknown).alias("CUSTOMER_STORE_SK"),
        F.coalesce("SALES_REPRESENTATIVE_SK", unknown).alias("SALES_REPRESENTATIVE_SK"),
        "SALES_BRANCH_CODE", "ORDER_DATE", F.year("ORDER_DATE").alias("ORDER_YEAR"),
        F.coalesce("ORDER_METHOD_CODE", unknown).alias("ORDER_METHOD_CODE"),
        "QUANTITY", "UNIT_COST", "UNIT_PRICE", "UNIT_SALE_PRICE", "ORDER_NUMBER", *more)


def with_measures(keyed: DataFrame) -> DataFrame:
    """The order fact's rows from ``keyed_lines``. All that is added follows from the row itself, so it is
    best done after the rows have been moved."""
    given = [c for c in ORDER_FACT_COLUMNS if c in keyed.columns and not c.startswith("UNIT_")]
    return keyed.select(*given, F.dayofmonth("ORDER_DATE").alias("ORDER_DAY"), F.month("ORDER_DATE").alias("ORDER_MONTH"),
                        *line_measure_columns()).select(*ORDER_FACT_COLUMNS)


def fact_returned_item(spark: SparkSession, src: str, order_fact: DataFrame | None = None) -> DataFrame:
    """One row per return with its line's keys and measures (repeated for a line returned twice),
    the product image and the return date's parts. Unknown lines give NULL measures and keys -1."""
    of = order_fact if order_fact is not None else fact_order_details(spark, src)
    of = of.select(F.col("ORDER_CODE").alias("ORDER_DETAIL_CODE"), "PRODUCT_NUMBER", "QUANTITY", "UNIT_COST", "UNIT_PRICE",
                   "UNIT_SALE_PRICE", "CUSTOMER_STORE_SK", "SALES_REPRESENTATIVE_SK", "ORDER_METHOD_CODE")
    r = read_table(spark, src, "returned_item").select(
        "RETURN_CODE", parse_text_date("RETURN_DATE").alias("RETURN_DATE"), "ORDER_DETAIL_CODE", "RETURN_REASON_CODE",
        "RETURN_QUANTITY")
    img = read_table(spark, src, "product").select("PRODUCT_NUMBER", "PRODUCT_IMAGE")
    # measures follow from a line's prices, so they are derived after the joins; only returned lines are needed: a semi join (its small side broadcastable) cuts the order
    # fact down before the left join from the returns, which cannot broadcast the returns side
    returned = r.select("ORDER_DETAIL_CODE").where(F.col("ORDER_DETAIL_CODE").isNotNull()).distinct()
    of = of.join(returned, "ORDER_DETAIL_CODE", "left_semi")
    j = r.join(of, "ORDER_DETAIL_CODE", "left").join(img, "PRODUCT_NUMBER", "left")
    unknown = F.lit(UNKNOWN_KEY).cast("long")
    return j.select(
        "RETURN_CODE", "RETURN_DATE", F.dayofmonth("RETURN_DATE").alias("RETURN_DAY"),
        F.month("RETURN_DATE").alias("RETURN_MONTH"), F.year("RETURN_DATE").alias("RETURN_YEAR"),
        F.coalesce("RETURN_REASON_CODE", unknown).alias("RETURN_REASON_CODE"), "RETURN_QUANTITY", "PRODUCT_IMAGE",
        "QUANTITY", *line_measure_columns(),
        F.coalesce("CUSTOMER_STORE_SK", unknown).alias("CUSTOMER_STORE_SK"),
        F.coalesce("ORDER_METHOD_CODE", unknown).alias("ORDER_METHOD_CODE"),
        F.coalesce("SALES_REPRESENTATIVE_SK", unknown).alias("SALES_REPRESENTATIVE_SK"), "PRODUCT_NUMBER",
    ).select(*RETURN_FACT_COLUMNS)


def fact_product_forecast(spark: SparkSession, src: str) -> DataFrame:
    """Expected volume per product and month as DECIMAL(15,2); rows with invalid cells left out,
    exact repeats once."""
    f = valid_feed(spark, src, "product_forecast")
    return f.select("PRODUCT_NUMBER", "YEAR", "MONTH", F.col("EXPECTED_VOLUME").try_cast(MONEY).alias("EXPECTED_VOLUME"))


def fact_inventory_levels(spark: SparkSession, src: str) -> DataFrame:
    """Month-end stock per product and month (a level: never summed over time)."""
    return valid_feed(spark, src, "inventory_levels").select(
        "INVENTORY_YEAR", "INVENTORY_MONTH", "PRODUCT_NUMBER", "INVENTORY_COUNT")


def period_end(year: str, month: str) -> F.Column:
    """Last day of a year/month pair; NULL when the month is not 1-12 or the year not 1-9999."""
    ok = F.col(month).between(1, 12) & F.col(year).between(1, 9999)
    return F.when(ok, F.last_day(F.make_date(F.col(year).cast("int"), F.col(month).cast("int"), F.lit(1))))


def fact_sales_target(spark: SparkSession, src: str, rep_dim: DataFrame | None = None) -> DataFrame:
    """Targets keyed by the representative version valid on the last day of the target month."""
    rep_dim = rep_dim if rep_dim is not None else dim_sales_representative(spark, src)
    t = valid_feed(spark, src, "sales_target").withColumn("_end", period_end("SALES_YEAR", "SALES_PERIOD"))
    t = lookup_as_of(t, "SALES_STAFF_CODE", "_end", rep_lookup_table(rep_dim), "EMPLOYEE_CODE", "SALES_REPRESENTATIVE_SK")
    return t.select(
        F.col("SALES_REPRESENTATIVE_SK").alias("SALES_REPRESENTATIVE"), "SALES_YEAR",
        F.col("SALES_PERIOD").cast("string").alias("SALES_PERIOD"), "RETAILER_NAME", "PRODUCT_NUMBER",
        F.col("SALES_TARGET").try_cast(MONEY).alias("SALES_TARGET"), F.col("RETAILER_CODE").cast("string").alias("RETAILER_CODE"))


def _yearly_fact(staged: DataFrame, rep_dim: DataFrame, code_col: str, out_col: str, as_text: bool) -> DataFrame:
    s = staged.withColumn("_end", F.when(F.col("YEAR").between(1, 9999), F.make_date(F.col("YEAR").cast("int"), F.lit(12), F.lit(31))))
    s = lookup_as_of(s, "SALES_REPRESENTATIVE_CODE", "_end", rep_lookup_table(rep_dim), "EMPLOYEE_CODE", "SALES_REPRESENTATIVE_SK")
    code = F.col(code_col).cast("string") if as_text else F.col(code_col)
    return s.select("YEAR", "SALES_REPRESENTATIVE_SK", code.alias(out_col)).distinct()


def fact_satisfaction(staged_satisfaction: DataFrame, rep_dim: DataFrame) -> DataFrame:
    """Which satisfaction type a representative had in a year (staging columns YEAR,
    SALES_REPRESENTATIVE_CODE, SATISFACTION_TYPE_CODE), keyed by the version valid on December 31."""
    return _yearly_fact(staged_satisfaction, rep_dim, "SATISFACTION_TYPE_CODE", "SATISFACTION_TYPE_CODE", False)


def fact_training(staged_training: DataFrame, rep_dim: DataFrame) -> DataFrame:
    """Which course a representative took in a year; the course code becomes text."""
    return _yearly_fact(staged_training, rep_dim, "COURSE_CODE", "COURSE_CODE", True)


def parse_order_dates(spark: SparkSession, src: str) -> DataFrame:
    """Each order's text date parsed, with day of month, month and year."""
    h = read_table(spark, src, "order_header").select("ORDER_NUMBER", parse_text_date("ORDER_DATE").alias("ORDER_DATE"))
    return h.select("ORDER_NUMBER", "ORDER_DATE", F.dayofmonth("ORDER_DATE").alias("ORDER_DAY"),
                    F.month("ORDER_DATE").alias("ORDER_MONTH"), F.year("ORDER_DATE").alias("ORDER_YEAR"))


def line_measures(spark: SparkSession, src: str) -> DataFrame:
    """Every order line with typed prices and its turnover, profit, margin and discount."""
    d = read_table(spark, src, "order_details")
    return d.select("ORDER_DETAIL_CODE", "QUANTITY", *line_measure_columns()).select(
        "ORDER_DETAIL_CODE", "QUANTITY", "UNIT_COST", "UNIT_PRICE", "UNIT_SALE_PRICE", "TURNOVER", "PROFIT", "MARGIN", "DISCOUNT")


def lookup_site_as_of(spark: SparkSession, src: str) -> DataFrame:
    """Each order's site code replaced by the key of the site version valid on the order date."""
    h = read_table(spark, src, "order_header").select("ORDER_NUMBER", "RETAILER_SITE_CODE",
                                                      parse_text_date("ORDER_DATE").alias("_d"))
    j = lookup_as_of(h, "RETAILER_SITE_CODE", "_d", site_version_keys(spark, src), "SITE_CODE", "CUSTOMER_STORE_SK")
    return j.select("ORDER_NUMBER", "RETAILER_SITE_CODE", "CUSTOMER_STORE_SK")


PARSE_ORDER_DATES_SQL = f"""
SELECT ORDER_NUMBER, {_sql.text_date('ORDER_DATE')} AS ORDER_DATE, CAST(day({_sql.text_date('ORDER_DATE')}) AS INTEGER) AS ORDER_DAY,
       CAST(month({_sql.text_date('ORDER_DATE')}) AS INTEGER) AS ORDER_MONTH, CAST(year({_sql.text_date('ORDER_DATE')}) AS INTEGER) AS ORDER_YEAR
FROM order_header
"""

_MEASURES = f"""{_sql.cents('d.UNIT_COST')} AS UNIT_COST, {_sql.cents('d.UNIT_PRICE')} AS UNIT_PRICE,
  {_sql.cents('d.UNIT_SALE_PRICE')} AS UNIT_SALE_PRICE, {_sql.turnover()} AS TURNOVER, {_sql.profit()} AS PROFIT,
  {_sql.margin()} AS MARGIN, {_sql.discount()} AS DISCOUNT"""

LINE_MEASURES_SQL = f"""
SELECT d.ORDER_DETAIL_CODE, d.QUANTITY, {_MEASURES} FROM order_details d
"""

_KEYED_HEADERS = f"""{_sql.SITE_VERSIONS}, {_sql.REP_VERSIONS}, hk AS (
  SELECT h.ORDER_NUMBER, h.RETAILER_NAME, h.SALES_BRANCH_CODE, h.ORDER_METHOD_CODE, {_sql.text_date('h.ORDER_DATE')} AS OD,
    COALESCE((SELECT k.SK FROM site_keys k WHERE k.SITE_CODE = h.RETAILER_SITE_CODE AND k.VALID_FROM <= {_sql.text_date('h.ORDER_DATE')}
              AND (k.VALID_TILL IS NULL OR {_sql.text_date('h.ORDER_DATE')} < k.VALID_TILL)), -1) AS CUSTOMER_STORE_SK,
    COALESCE((SELECT k.SK FROM rep_keys k WHERE k.EMPLOYEE_CODE = h.SALES_STAFF_CODE AND k.VALID_FROM <= {_sql.text_date('h.ORDER_DATE')}
              AND (k.VALID_TILL IS NULL OR {_sql.text_date('h.ORDER_DATE')} < k.VALID_TILL)), -1) AS SALES_REPRESENTATIVE_SK
  FROM order_header h
)"""

LOOKUP_SITE_AS_OF_SQL = f"""
WITH {_sql.SITE_VERSIONS}
SELECT h.ORDER_NUMBER, h.RETAILER_SITE_CODE,
  COALESCE((SELECT k.SK FROM site_keys k WHERE k.SITE_CODE = h.RETAILER_SITE_CODE AND k.VALID_FROM <= {_sql.text_date('h.ORDER_DATE')}
            AND (k.VALID_TILL IS NULL OR {_sql.text_date('h.ORDER_DATE')} < k.VALID_TILL)), -1) AS CUSTOMER_STORE_SK
FROM order_header h
"""

_ORDER_FACT = f"""order_fact AS (
  SELECT d.ORDER_DETAIL_CODE AS ORDER_CODE, d.PRODUCT_NUMBER, hk.RETAILER_NAME, COALESCE(hk.CUSTOMER_STORE_SK, -1) AS CUSTOMER_STORE_SK,
    COALESCE(hk.SALES_REPRESENTATIVE_SK, -1) AS SALES_REPRESENTATIVE_SK, hk.SALES_BRANCH_CODE, hk.OD AS ORDER_DATE,
    CAST(day(hk.OD) AS INTEGER) AS ORDER_DAY, CAST(month(hk.OD) AS INTEGER) AS ORDER_MONTH, CAST(year(hk.OD) AS INTEGER) AS ORDER_YEAR,
    COALESCE(hk.ORDER_METHOD_CODE, -1) AS ORDER_METHOD_CODE, {_sql.margin()} AS MARGIN, {_sql.discount()} AS DISCOUNT,
    {_sql.turnover()} AS TURNOVER, {_sql.profit()} AS PROFIT, d.QUANTITY, {_sql.cents('d.UNIT_COST')} AS UNIT_COST,
    {_sql.cents('d.UNIT_SALE_PRICE')} AS UNIT_SALE_PRICE, {_sql.cents('d.UNIT_PRICE')} AS UNIT_PRICE
  FROM order_details d LEFT JOIN hk ON d.ORDER_NUMBER = hk.ORDER_NUMBER
)"""

FACT_ORDER_DETAILS_SQL = f"""
WITH {_KEYED_HEADERS}, {_ORDER_FACT}
SELECT * FROM order_fact
"""

FACT_RETURNED_ITEM_SQL = f"""
WITH {_KEYED_HEADERS}, {_ORDER_FACT}
SELECT r.RETURN_CODE, {_sql.text_date('r.RETURN_DATE')} AS RETURN_DATE, CAST(day({_sql.text_date('r.RETURN_DATE')}) AS INTEGER) AS RETURN_DAY,
  CAST(month({_sql.text_date('r.RETURN_DATE')}) AS INTEGER) AS RETURN_MONTH, CAST(year({_sql.text_date('r.RETURN_DATE')}) AS INTEGER) AS RETURN_YEAR,
  COALESCE(r.RETURN_REASON_CODE, -1) AS RETURN_REASON_CODE, r.RETURN_QUANTITY, p.PRODUCT_IMAGE, f.QUANTITY, f.MARGIN, f.DISCOUNT,
  f.PROFIT, f.TURNOVER, f.UNIT_COST, f.UNIT_SALE_PRICE, f.UNIT_PRICE, COALESCE(f.CUSTOMER_STORE_SK, -1) AS CUSTOMER_STORE_SK,
  COALESCE(f.ORDER_METHOD_CODE, -1) AS ORDER_METHOD_CODE, COALESCE(f.SALES_REPRESENTATIVE_SK, -1) AS SALES_REPRESENTATIVE_SK,
  f.PRODUCT_NUMBER
FROM returned_item r LEFT JOIN order_fact f ON r.ORDER_DETAIL_CODE = f.ORDER_CODE LEFT JOIN product p ON f.PRODUCT_NUMBER = p.PRODUCT_NUMBER
"""

FACT_PRODUCT_FORECAST_SQL = f"""
WITH {_sql.valid_feed('product_forecast', 'vf', ['PRODUCT_NUMBER', 'YEAR', 'MONTH', 'EXPECTED_VOLUME'])}
SELECT PRODUCT_NUMBER, YEAR, MONTH, TRY_CAST(EXPECTED_VOLUME AS DECIMAL(15,2)) AS EXPECTED_VOLUME FROM vf
"""

FACT_INVENTORY_LEVELS_SQL = f"""
WITH {_sql.valid_feed('inventory_levels', 'vi', ['INVENTORY_YEAR', 'INVENTORY_MONTH', 'PRODUCT_NUMBER', 'INVENTORY_COUNT'])}
SELECT * FROM vi
"""

FACT_SALES_TARGET_SQL = f"""
WITH {_sql.REP_VERSIONS},
{_sql.valid_feed('sales_target', 'vt', ['SALES_STAFF_CODE', 'SALES_YEAR', 'SALES_PERIOD', 'PRODUCT_NUMBER', 'SALES_TARGET', 'RETAILER_CODE'], ['RETAILER_NAME'])},
t AS (SELECT *, CASE WHEN SALES_PERIOD BETWEEN 1 AND 12 AND SALES_YEAR BETWEEN 1 AND 9999
                     THEN last_day(make_date(CAST(SALES_YEAR AS INTEGER), CAST(SALES_PERIOD AS INTEGER), 1)) END AS E FROM vt)
SELECT COALESCE((SELECT k.SK FROM rep_keys k WHERE k.EMPLOYEE_CODE = t.SALES_STAFF_CODE AND k.VALID_FROM <= t.E
                 AND (k.VALID_TILL IS NULL OR t.E < k.VALID_TILL)), -1) AS SALES_REPRESENTATIVE,
  SALES_YEAR, CAST(SALES_PERIOD AS VARCHAR) AS SALES_PERIOD, RETAILER_NAME, PRODUCT_NUMBER,
  TRY_CAST(SALES_TARGET AS DECIMAL(15,2)) AS SALES_TARGET, CAST(RETAILER_CODE AS VARCHAR) AS RETAILER_CODE
FROM t
"""


def fact_key_coverage(spark: SparkSession, src: str) -> DataFrame:
    """Per fact (order_details by order year, returned_item by return year) the rows and how many
    of them carry the unknown site or representative key -1: a check after each warehouse load."""
    site = dim_customer_site(spark, src)
    rep = dim_sales_representative(spark, src)
    orders = fact_order_details(spark, src, site, rep)
    returns = fact_returned_item(spark, src, orders)

    def cover(df: DataFrame, name: str, year: str) -> DataFrame:
        return df.groupBy(F.col(year).alias("YEAR")).agg(
            F.count(F.lit(1)).alias("ROWS"),
            F.count_if(F.col("CUSTOMER_STORE_SK") == UNKNOWN_KEY).alias("UNKNOWN_SITE"),
            F.count_if(F.col("SALES_REPRESENTATIVE_SK") == UNKNOWN_KEY).alias("UNKNOWN_REPRESENTATIVE"),
        ).select(F.lit(name).alias("FACT"), "YEAR", "ROWS", "UNKNOWN_SITE", "UNKNOWN_REPRESENTATIVE")

    return cover(orders, "order_details", "ORDER_YEAR").unionByName(cover(returns, "returned_item", "RETURN_YEAR"))


FACT_KEY_COVERAGE_SQL = f"""
WITH {_KEYED_HEADERS}, {_ORDER_FACT}, return_fact AS (
  SELECT CAST(year({_sql.text_date('r.RETURN_DATE')}) AS INTEGER) AS YEAR, COALESCE(f.CUSTOMER_STORE_SK, -1) AS CUSTOMER_STORE_SK,
         COALESCE(f.SALES_REPRESENTATIVE_SK, -1) AS SALES_REPRESENTATIVE_SK
  FROM returned_item r LEFT JOIN order_fact f ON r.ORDER_DETAIL_CODE = f.ORDER_CODE
)
SELECT 'order_details' AS FACT, ORDER_YEAR AS YEAR, COUNT(*) AS ROWS, COUNT(*) FILTER (WHERE CUSTOMER_STORE_SK = -1) AS UNKNOWN_SITE,
       COUNT(*) FILTER (WHERE SALES_REPRESENTATIVE_SK = -1) AS UNKNOWN_REPRESENTATIVE FROM order_fact GROUP BY 2
UNION ALL
SELECT 'returned_item', YEAR, COUNT(*), COUNT(*) FILTER (WHERE CUSTOMER_STORE_SK = -1),
       COUNT(*) FILTER (WHERE SALES_REPRESENTATIVE_SK = -1) FROM return_fact GROUP BY 2
"""
