"""Data-quality jobs over the source tables: conformed headers, key, not-null, domain, foreign key
and type-fit checks, integer cells of the CSV feeds, price and target anomalies, row counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwforge.functions.cells import cell_text, is_strict_long
from dwforge.functions.dates import parse_text_date
from dwforge.functions.money import cents
from dwforge.operators import checks
from dwforge.plans import sqltext as _sql
from dwforge.plans.base import FEED_INTEGER_COLUMNS, FEED_KEYS, HEADER_COLS
from dwforge.sources.tables import latest_extract, read_table

EXTRACT_TABLES = ["retailer_site", "customer_store", "sales_staff", "sales_representative"]
PLAIN_TABLES = ["order_header", "order_details", "returned_item", "product", "product_type"]
FEEDS = ["sales_target", "inventory_levels", "product_forecast"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def staged_source(spark: SparkSession, src: str, table: str) -> DataFrame:
    """A source table as staging sees it: extract tables reduced to their latest extract."""
    df = read_table(spark, src, table)
    return latest_extract(df) if table in EXTRACT_TABLES else df


def primary_key(spark: SparkSession, src: str, table: str) -> list[str]:
    if table in FEED_KEYS:
        return FEED_KEYS[table]
    return [staged_source(spark, src, table).columns[0]]


def conform_order_header(spark: SparkSession, src: str) -> DataFrame:
    """Order headers in staging column order and types, values unchanged, with ORDER_DATE_VALID
    telling whether the text date parses (NULL for a NULL date)."""
    h = read_table(spark, src, "order_header")
    valid = F.when(F.col("ORDER_DATE").isNotNull(), parse_text_date("ORDER_DATE").isNotNull())
    types = {"RETAILER_NAME": "string", "ORDER_DATE": "string"}
    return h.select(*[F.col(c).cast(types.get(c, "bigint")).alias(c) for c in HEADER_COLS], valid.alias("ORDER_DATE_VALID"))


def check_primary_keys(spark: SparkSession, src: str) -> DataFrame:
    """Every key value occurring more than once or with a NULL part, per staged source table."""
    out = []
    for t in PLAIN_TABLES + EXTRACT_TABLES + FEEDS:
        df = staged_source(spark, src, t)
        out.append(checks.duplicate_or_null_keys(df, primary_key(spark, src, t), t))
    return _union(out)


def check_not_null(spark: SparkSession, src: str) -> DataFrame:
    """NULL counts of the required columns."""
    return _union([
        checks.null_counts(staged_source(spark, src, "customer_store"), ["ACTIVE_INDICATOR"], "customer_store"),
        checks.null_counts(staged_source(spark, src, "retailer_site"), ["ACTIVE_INDICATOR"], "retailer_site"),
        checks.null_counts(read_table(spark, src, "order_details"), ["ORDER_NUMBER", "PRODUCT_NUMBER"], "order_details"),
        checks.null_counts(read_table(spark, src, "order_header"), ["ORDER_METHOD_CODE"], "order_header"),
    ])


def check_active_flag_domain(spark: SparkSession, src: str) -> DataFrame:
    """Site rows, over all extracts, whose active flag is neither 0 nor 1 (NULL passes)."""
    out = []
    for t in ["customer_store", "retailer_site"]:
        df = read_table(spark, src, t)
        code = df.columns[0]
        out.append(checks.outside_domain(df, "ACTIVE_INDICATOR", [0, 1]).select(
            F.lit(t).alias("TABLE_NAME"), F.col(code).alias("SITE_CODE"), "SNAPSHOT_DATE", "ACTIVE_INDICATOR"))
    return _union(out)


FOREIGN_KEYS = [
    ("order_details", "ORDER_NUMBER", "order_header", "ORDER_NUMBER"),
    ("order_details", "PRODUCT_NUMBER", "product", "PRODUCT_NUMBER"),
    ("returned_item", "ORDER_DETAIL_CODE", "order_details", "ORDER_DETAIL_CODE"),
    ("product", "PRODUCT_TYPE_CODE", "product_type", "PRODUCT_TYPE_CODE"),
    ("order_header", "RETAILER_SITE_CODE", "retailer_site", "RETAILER_SITE_CODE"),
    ("order_header", "SALES_STAFF_CODE", "sales_staff", "SALES_STAFF_CODE"),
    ("sales_representative", "MANAGER_CODE", "sales_representative", "SALES_REPRESENTATIVE_CODE"),
]


def check_foreign_keys(spark: SparkSession, src: str) -> DataFrame:
    """Orphan rows and orphan values per declared relation (latest extracts)."""
    return _union([
        checks.orphan_summary(staged_source(spark, src, ct), ct, cc, staged_source(spark, src, pt), pt, pc)
        for ct, cc, pt, pc in FOREIGN_KEYS])


TEXT_LIMITS = [("product", "DESCRIPTION", 500), ("product", "PRODUCT_NAME", 100), ("product", "PRODUCT_IMAGE", 255),
               ("retailer_site", "CITY", 50), ("retailer_site", "ADDRESS1", 100), ("order_header", "RETAILER_NAME", 100)]
MONEY_COLUMNS = [("order_details", "UNIT_PRICE"), ("order_details", "UNIT_COST"), ("order_details", "UNIT_SALE_PRICE")]


def check_type_fit(spark: SparkSession, src: str) -> DataFrame:
    """Values that would not fit the warehouse declarations: text too long, money overflowing."""
    out = [checks.too_long(read_table(spark, src, t), c, n, t) for t, c, n in TEXT_LIMITS]
    out += [checks.money_overflow(read_table(spark, src, t), c, t) for t, c in MONEY_COLUMNS]
    return _union(out)


def invalid_integer_cells(spark: SparkSession, src: str) -> DataFrame:
    """TABLE_NAME, COLUMN_NAME, CELL for every integer cell of the feeds that is not an integer."""
    out = []
    for t in FEEDS:
        cols = FEED_INTEGER_COLUMNS[t]
        df = read_table(spark, src, t).select(*cols)
        long = df.unpivot([], cols, "COLUMN_NAME", "CELL")
        out.append(long.where(~is_strict_long("CELL")).select(F.lit(t).alias("TABLE_NAME"), "COLUMN_NAME",
                                                               cell_text("CELL").alias("CELL")))
    return _union(out)


def check_csv_integers(spark: SparkSession, src: str) -> DataFrame:
    """Distinct invalid integer cells of the CSV feeds with their number of occurrences."""
    return invalid_integer_cells(spark, src).groupBy("TABLE_NAME", "COLUMN_NAME", "CELL").agg(F.count(F.lit(1)).alias("N"))


def price_anomalies(spark: SparkSession, src: str) -> DataFrame:
    """Order lines with a zero list price, a sale price above list, cost above sale price, a
    missing or non-positive quantity, or a missing cost or sale price."""
    d = read_table(spark, src, "order_details")
    f = F.coalesce
    no = F.lit(False)
    out = d.select(
        "ORDER_DETAIL_CODE",
        f(F.col("UNIT_PRICE") == 0, no).alias("ZERO_PRICE"),
        f(cents("UNIT_SALE_PRICE") > cents("UNIT_PRICE"), no).alias("ABOVE_LIST"),
        f(cents("UNIT_COST") > cents("UNIT_SALE_PRICE"), no).alias("BELOW_COST"),
        f(F.col("QUANTITY") <= 0, F.lit(True)).alias("BAD_QUANTITY"),
        (F.col("UNIT_COST").isNull() | F.col("UNIT_SALE_PRICE").isNull()).alias("MISSING_PRICE"))
    flags = ["ZERO_PRICE", "ABOVE_LIST", "BELOW_COST", "BAD_QUANTITY", "MISSING_PRICE"]
    return out.where(reduce(lambda a, b: a | b, [F.col(c) for c in flags]))


def duplicate_target_rows(spark: SparkSession, src: str) -> DataFrame:
    """Target keys held by two or more rows, telling exact re-sent rows from conflicting ones."""
    keys = FEED_KEYS["sales_target"]
    t = read_table(spark, src, "sales_target")
    rows = t.groupBy(*t.columns).agg(F.count(F.lit(1)).alias("_n"))
    g = rows.groupBy(*keys).agg(F.sum("_n").cast("long").alias("ROWS"), F.count(F.lit(1)).alias("DISTINCT_ROWS"))
    return g.where(F.col("ROWS") >= 2).select(
        *keys, "ROWS", "DISTINCT_ROWS", F.when(F.col("DISTINCT_ROWS") == 1, "exact").otherwise("conflict").alias("KIND"))


STAGED_TABLES = PLAIN_TABLES[:1] + ["order_details", "returned_item", "product", "product_type", "retailer_site",
                                    "sales_staff", "sales_representative", "customer_store"] + FEEDS


def staging_row_counts(spark: SparkSession, src: str) -> DataFrame:
    """Rows per source table as staging counts them (latest extract only for extract tables)."""
    return _union([staged_source(spark, src, t).agg(F.count(F.lit(1)).alias("ROWS")).select(
        F.lit(t).alias("TABLE_NAME"), "ROWS") for t in STAGED_TABLES])


def _latest(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE SNAPSHOT_DATE = (SELECT MAX(SNAPSHOT_DATE) FROM {table}))"


CONFORM_ORDER_HEADER_SQL = f"""
SELECT ORDER_NUMBER, RETAILER_NAME, RETAILER_SITE_CODE, RETAILER_CONTACT_CODE, SALES_STAFF_CODE, SALES_BRANCH_CODE, ORDER_DATE,
       ORDER_METHOD_CODE, CASE WHEN ORDER_DATE IS NULL THEN NULL ELSE {_sql.text_date('ORDER_DATE')} IS NOT NULL END AS ORDER_DATE_VALID
FROM order_header
"""


def _pk_sql(table: str, src: str, cols: list[str]) -> str:
    parts = " || '|' || ".join(f"COALESCE(CAST({c} AS VARCHAR), '')" for c in cols)
    any_null = " OR ".join(f"{c} IS NULL" for c in cols)
    return (f"SELECT '{table}' AS TABLE_NAME, {parts} AS KEY_VALUE, COUNT(*) AS N, BOOL_OR({any_null}) AS HAS_NULL "
            f"FROM {src} GROUP BY 2")


CHECK_PRIMARY_KEYS_SQL = "SELECT TABLE_NAME, KEY_VALUE, N FROM (" + " UNION ALL ".join(
    [_pk_sql(t, t, [c]) for t, c in [("order_header", "ORDER_NUMBER"), ("order_details", "ORDER_DETAIL_CODE"),
                                      ("returned_item", "RETURN_CODE"), ("product", "PRODUCT_NUMBER"),
                                      ("product_type", "PRODUCT_TYPE_CODE")]]
    + [_pk_sql(t, _latest(t), [c]) for t, c in [("retailer_site", "RETAILER_SITE_CODE"), ("customer_store", "CUSTOMER_SITE_CODE"),
                                                 ("sales_staff", "SALES_STAFF_CODE"),
                                                 ("sales_representative", "SALES_REPRESENTATIVE_CODE")]]
    + [_pk_sql(t, t, FEED_KEYS[t]) for t in FEEDS]) + ") WHERE N > 1 OR HAS_NULL"

CHECK_NOT_NULL_SQL = f"""
SELECT 'customer_store' AS TABLE_NAME, 'ACTIVE_INDICATOR' AS COLUMN_NAME, COUNT(*) FILTER (WHERE ACTIVE_INDICATOR IS NULL) AS N FROM {_latest('customer_store')}
UNION ALL SELECT 'retailer_site', 'ACTIVE_INDICATOR', COUNT(*) FILTER (WHERE ACTIVE_INDICATOR IS NULL) FROM {_latest('retailer_site')}
UNION ALL SELECT 'order_details', 'ORDER_NUMBER', COUNT(*) FILTER (WHERE ORDER_NUMBER IS NULL) FROM order_details
UNION ALL SELECT 'order_details', 'PRODUCT_NUMBER', COUNT(*) FILTER (WHERE PRODUCT_NUMBER IS NULL) FROM order_details
UNION ALL SELECT 'order_header', 'ORDER_METHOD_CODE', COUNT(*) FILTER (WHERE ORDER_METHOD_CODE IS NULL) FROM order_header
"""

CHECK_ACTIVE_FLAG_DOMAIN_SQL = """
SELECT 'customer_store' AS TABLE_NAME, CUSTOMER_SITE_CODE AS SITE_CODE, SNAPSHOT_DATE, ACTIVE_INDICATOR FROM customer_store
  WHERE ACTIVE_INDICATOR IS NOT NULL AND ACTIVE_INDICATOR NOT IN (0, 1)
UNION ALL
SELECT 'retailer_site', RETAILER_SITE_CODE, SNAPSHOT_DATE, ACTIVE_INDICATOR FROM retailer_site
  WHERE ACTIVE_INDICATOR IS NOT NULL AND ACTIVE_INDICATOR NOT IN (0, 1)
"""


def _fk_sql(ct: str, cc: str, pt: str, pc: str) -> str:
    child = _latest(ct) if ct in EXTRACT_TABLES else ct
    parent = _latest(pt) if pt in EXTRACT_TABLES else pt
    return (f"SELECT '{ct}.{cc}' AS CHILD, '{pt}.{pc}' AS PARENT, COUNT(*) AS ORPHAN_ROWS, COUNT(DISTINCT c.{cc}) AS ORPHAN_VALUES "
            f"FROM {child} c WHERE c.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pc} = c.{cc})")


CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(_fk_sql(*fk) for fk in FOREIGN_KEYS)

CHECK_TYPE_FIT_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS TABLE_NAME, '{c}' AS COLUMN_NAME, 'length>{n}' AS RULE, COUNT(*) FILTER (WHERE length({c}) > {n}) AS N FROM {t}"
     for t, c, n in TEXT_LIMITS]
    + [f"SELECT '{t}', '{c}', 'decimal(15,2)', COUNT(*) FILTER (WHERE {c} IS NOT NULL AND "
       f"(TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,2)) IS NULL OR abs(round(TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,18)), 2)) >= 10000000000000)) FROM {t}"
       for t, c in MONEY_COLUMNS])

CHECK_CSV_INTEGERS_SQL = "SELECT TABLE_NAME, COLUMN_NAME, CELL, COUNT(*) AS N FROM (" + " UNION ALL ".join(
    f"SELECT '{t}' AS TABLE_NAME, '{c}' AS COLUMN_NAME, COALESCE({c}, '') AS CELL FROM {t} WHERE {_sql.strict_long(c)} IS NULL"
    for t in FEEDS for c in FEED_INTEGER_COLUMNS[t]) + ") GROUP BY 1, 2, 3"

PRICE_ANOMALIES_SQL = f"""
WITH f AS (
  SELECT ORDER_DETAIL_CODE, COALESCE(UNIT_PRICE = 0, FALSE) AS ZERO_PRICE,
    COALESCE({_sql.cents('UNIT_SALE_PRICE')} > {_sql.cents('UNIT_PRICE')}, FALSE) AS ABOVE_LIST,
    COALESCE({_sql.cents('UNIT_COST')} > {_sql.cents('UNIT_SALE_PRICE')}, FALSE) AS BELOW_COST,
    COALESCE(QUANTITY <= 0, TRUE) AS BAD_QUANTITY, (UNIT_COST IS NULL OR UNIT_SALE_PRICE IS NULL) AS MISSING_PRICE
  FROM order_details
)
SELECT * FROM f WHERE ZERO_PRICE OR ABOVE_LIST OR BELOW_COST OR BAD_QUANTITY OR MISSING_PRICE
"""

DUPLICATE_TARGET_ROWS_SQL = """
SELECT SALES_STAFF_CODE, SALES_YEAR, SALES_PERIOD, PRODUCT_NUMBER, RETAILER_CODE, COUNT(*) AS ROWS,
  COUNT(DISTINCT (SALES_STAFF_CODE, SALES_YEAR, SALES_PERIOD, RETAILER_NAME, PRODUCT_NUMBER, SALES_TARGET, RETAILER_CODE)) AS DISTINCT_ROWS,
  CASE WHEN COUNT(DISTINCT (SALES_STAFF_CODE, SALES_YEAR, SALES_PERIOD, RETAILER_NAME, PRODUCT_NUMBER, SALES_TARGET, RETAILER_CODE)) = 1
       THEN 'exact' ELSE 'conflict' END AS KIND
FROM sales_target GROUP BY 1, 2, 3, 4, 5 HAVING COUNT(*) >= 2
"""

STAGING_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS TABLE_NAME, COUNT(*) AS ROWS FROM {_latest(t) if t in EXTRACT_TABLES else t}" for t in STAGED_TABLES)
