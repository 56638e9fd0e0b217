"""Warehouse dimensions.

Versioned dimensions (customer site, sales representative) are built from the successive full
extracts of both source systems: per extract date the twins are merged, the per-date states are
turned into type 2 versions (``operators.scd2``) and numbered with dense surrogate keys. Each
versioned dimension has one unknown row with key -1 that facts point at when no version matches.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from dwforge.functions.cells import strict_long
from dwforge.functions.dates import parse_text_date, trim_ws
from dwforge.operators.merge import merge_twins
from dwforge.operators.scd2 import OPEN_FROM, apply_extract, build_versions, extract_calendar, insert_extract, number_versions
from dwforge.plans import sqltext as _sql
from dwforge.plans.base import countries
from dwforge.sources.tables import SNAPSHOT, latest_extract, read_table

SITE_TRACKED = ["ADDRESS1", "ADDRESS2", "CITY", "REGION", "POSTAL_ZONE", "COUNTRY_CODE", "ACTIVE_INDICATOR"]
SITE_CARRIED = ["PK_RETAILER_SITE", "PK_CUSTOMER_STORE"]
SITE_DIM_COLUMNS = ["CUSTOMER_STORE_SK", "ADDRESS1", "ADDRESS2", "CITY", "REGION", "POSTAL_ZONE", "COUNTRY",
                    "TERRITORY_NAME_EN", "ACTIVE_INDICATOR", "PK_RETAILER_SITE", "PK_CUSTOMER_STORE", "VALID_FROM", "VALID_TILL"]

EMPLOYEE_TEXT = ["FIRST_NAME", "LAST_NAME", "POSITION_EN", "WORK_PHONE", "EXTENSION", "FAX", "EMAIL", "DATE_HIRED"]
REP_TRACKED = ["FIRST_NAME", "LAST_NAME", "POSITION_EN", "WORK_PHONE", "EXTENSION", "FAX", "EMAIL", "DATE_HIRED",
               "SALES_OFFICE_CODE", "MANAGER_CODE", "PK_SALES_BRANCH"]
REP_DIM_COLUMNS = ["SALES_REPRESENTATIVE_SK", "EMPLOYEE_CODE", "FIRST_NAME", "LAST_NAME", "POSITION_EN", "WORK_PHONE",
                   "EXTENSION", "FAX", "EMAIL", "DATE_HIRED", "SALES_OFFICE_CODE", "MANAGER_CODE", "PK_SALES_OFFICE",
                   "PK_SALES_BRANCH", "VALID_FROM", "VALID_TILL"]


def _flag(c: str) -> F.Column:
    """Active flag as one character: '1' or '0'; any other value is unknown (NULL)."""
    return F.when(F.col(c) == 1, "1").when(F.col(c) == 0, "0")


def _site_text(c: str) -> F.Column:
    return trim_ws(c)


# ---------------------------------------------------------------- sites

def site_states(spark: SparkSession, src: str, latest_only: bool = False) -> DataFrame:
    """Merged site state per extract date: sales-system values win, CRM values fill gaps; text
    trimmed, case kept. One row per (SITE_CODE, SNAPSHOT_DATE)."""
    rs = read_table(spark, src, "retailer_site")
    cs = read_table(spark, src, "customer_store")
    if latest_only:
        rs, cs = latest_extract(rs, keep_snapshot=True), latest_extract(cs, keep_snapshot=True)
    a = rs.select("RETAILER_SITE_CODE", SNAPSHOT, "RETAILER_CODE", *[_site_text(c).alias(c) for c in
                  ["ADDRESS1", "ADDRESS2", "CITY", "REGION", "POSTAL_ZONE"]], "COUNTRY_CODE",
                  _flag("ACTIVE_INDICATOR").alias("ACTIVE_INDICATOR")).dropDuplicates(["RETAILER_SITE_CODE", SNAPSHOT])
    b = cs.select("CUSTOMER_SITE_CODE", SNAPSHOT, "CUSTOMER_CODE", _site_text("STREET").alias("STREET"),
                  _site_text("ADDITION").alias("ADDITION"), _site_text("CITY").alias("CITY"), _site_text("STATE").alias("STATE"),
                  _site_text("ZIPCODE").alias("ZIPCODE"), "COUNTRY_CODE",
                  _flag("ACTIVE_INDICATOR").alias("ACTIVE_INDICATOR")).dropDuplicates(["CUSTOMER_SITE_CODE", SNAPSHOT])
    attrs = {
        "ADDRESS1": ("ADDRESS1", "STREET"), "ADDRESS2": ("ADDRESS2", "ADDITION"), "CITY": ("CITY", "CITY"),
        "REGION": ("REGION", "STATE"), "POSTAL_ZONE": ("POSTAL_ZONE", "ZIPCODE"), "COUNTRY_CODE": ("COUNTRY_CODE", "COUNTRY_CODE"),
        "ACTIVE_INDICATOR": ("ACTIVE_INDICATOR", "ACTIVE_INDICATOR"), "RETAILER_CODE": ("RETAILER_CODE", "CUSTOMER_CODE"),
    }
    if latest_only:
        # each system's own latest extract, even if the two dates differ
        a, b = a.drop(SNAPSHOT), b.drop(SNAPSHOT)
        return merge_twins(a, b, "RETAILER_SITE_CODE", "CUSTOMER_SITE_CODE", attrs, "SITE_CODE",
                           "PK_RETAILER_SITE", "PK_CUSTOMER_STORE")
    return merge_twins(a, b, "RETAILER_SITE_CODE", "CUSTOMER_SITE_CODE", attrs, "SITE_CODE",
                       "PK_RETAILER_SITE", "PK_CUSTOMER_STORE", extra_keys=(SNAPSHOT,))


def merge_site_twins(spark: SparkSession, src: str) -> DataFrame:
    """One row per site of the latest extracts, sales-system values first."""
    m = site_states(spark, src, latest_only=True)
    return m.select("SITE_CODE", *SITE_TRACKED, "RETAILER_CODE", "PK_RETAILER_SITE", "PK_CUSTOMER_STORE")


def extract_dates(spark: SparkSession, src: str, *tables: str) -> DataFrame:
    """The dates on which any of the tables was extracted."""
    dates = [read_table(spark, src, t).select(SNAPSHOT).distinct() for t in tables]
    return reduce(DataFrame.union, dates)


def dated_before(rows: DataFrame, before: dt.date | None) -> DataFrame:
    return rows if before is None else rows.where(F.col(SNAPSHOT) < F.lit(before))


def site_versions(spark: SparkSession, src: str, before: dt.date | None = None) -> DataFrame:
    """Type 2 versions of the merged sites over all extracts (or those dated before ``before``)."""
    return build_versions(dated_before(site_states(spark, src), before), "SITE_CODE", SNAPSHOT, SITE_TRACKED, SITE_CARRIED,
                          dated_before(extract_dates(spark, src, "retailer_site", "customer_store"), before))


def scd2_site_history(spark: SparkSession, src: str) -> DataFrame:
    """Versioned history of merged retailer sites, one row per version."""
    return site_versions(spark, src).select("SITE_CODE", *SITE_TRACKED, "VALID_FROM", "VALID_TILL")


def site_version_keys(spark: SparkSession, src: str) -> DataFrame:
    """Site versions with their surrogate key CUSTOMER_STORE_SK."""
    return number_versions(site_versions(spark, src), "SITE_CODE", "CUSTOMER_STORE_SK")


def _unknown_site_row(spark: SparkSession) -> DataFrame:
    return spark.range(1).select(F.lit(None).cast("long").alias("SITE_CODE"), F.lit(OPEN_FROM).alias("VALID_FROM"),
                                 F.lit(-1).cast("long").alias("CUSTOMER_STORE_SK"))


def site_surrogate_keys(spark: SparkSession, src: str) -> DataFrame:
    """SITE_CODE, VALID_FROM, CUSTOMER_STORE_SK per version plus the unknown row -1."""
    k = site_version_keys(spark, src).select("SITE_CODE", "VALID_FROM", "CUSTOMER_STORE_SK")
    return k.unionByName(_unknown_site_row(spark))


def site_dimension_rows(spark: SparkSession, src: str, keyed: DataFrame) -> DataFrame:
    """Dimension columns for keyed site versions (adds country and territory names)."""
    c = countries(spark, src).select("COUNTRY_CODE", "COUNTRY", "TERRITORY_NAME_EN")
    return keyed.join(F.broadcast(c), "COUNTRY_CODE", "left").select(*SITE_DIM_COLUMNS)


def with_unknown_site(spark: SparkSession, dim: DataFrame) -> DataFrame:
    unknown = spark.range(1).select(
        F.lit(-1).cast("long").alias("CUSTOMER_STORE_SK"),
        *[F.lit(None).cast("string").alias(c) for c in SITE_DIM_COLUMNS[1:9]],
        F.lit(None).cast("long").alias("PK_RETAILER_SITE"), F.lit(None).cast("long").alias("PK_CUSTOMER_STORE"),
        F.lit(OPEN_FROM).alias("VALID_FROM"), F.lit(None).cast(DateType()).alias("VALID_TILL"))
    return dim.unionByName(unknown)


def dim_customer_site(spark: SparkSession, src: str) -> DataFrame:
    """Versioned customer-site dimension with country and territory names and the unknown row."""
    return with_unknown_site(spark, site_dimension_rows(spark, src, site_version_keys(spark, src)))


def site_dimension_state(spark: SparkSession, src: str, before: dt.date | None = None) -> DataFrame:
    """The internal state of the site dimension: business key, surrogate key, tracked and carried
    columns and validity. It is what an incremental load reads back."""
    v = site_versions(spark, src, before)
    return number_versions(v, "SITE_CODE", "CUSTOMER_STORE_SK").select(
        "SITE_CODE", "CUSTOMER_STORE_SK", *SITE_TRACKED, *SITE_CARRIED, "VALID_FROM", "VALID_TILL")


def apply_site_extract(spark: SparkSession, src: str, previous_state: DataFrame, as_of: dt.date) -> DataFrame:
    """Apply the extract dated ``as_of`` to a previous site dimension state."""
    extract = site_states(spark, src).where(F.col(SNAPSHOT) == F.lit(as_of)).drop(SNAPSHOT)
    return apply_extract(previous_state, extract, "SITE_CODE", "CUSTOMER_STORE_SK", SITE_TRACKED, SITE_CARRIED, as_of)


def insert_site_extract(spark: SparkSession, src: str, previous_state: DataFrame, late: dt.date) -> DataFrame:
    """Fit the extract dated ``late`` into a site dimension state that has newer ones already."""
    return insert_extract(previous_state, site_states(spark, src), extract_dates(spark, src, "retailer_site", "customer_store"),
                          "SITE_CODE", "CUSTOMER_STORE_SK", SITE_TRACKED, SITE_CARRIED, SNAPSHOT, late)


# ---------------------------------------------------------------- employees

def employee_states(spark: SparkSession, src: str, latest_only: bool = False) -> DataFrame:
    """Merged employee per extract date: sales-staff values win, representative values fill gaps;
    branch from the staff system, else the office; office and manager from the staff system of
    representatives."""
    st = read_table(spark, src, "sales_staff")
    rp = read_table(spark, src, "sales_representative")
    if latest_only:
        st, rp = latest_extract(st, keep_snapshot=True), latest_extract(rp, keep_snapshot=True)
    a = st.select("SALES_STAFF_CODE", SNAPSHOT, *EMPLOYEE_TEXT, "SALES_BRANCH_CODE").dropDuplicates(["SALES_STAFF_CODE", SNAPSHOT])
    b = rp.select("SALES_REPRESENTATIVE_CODE", SNAPSHOT, *EMPLOYEE_TEXT, "SALES_OFFICE_CODE", "MANAGER_CODE").dropDuplicates(
        ["SALES_REPRESENTATIVE_CODE", SNAPSHOT])
    attrs = {c: (c, c) for c in EMPLOYEE_TEXT}
    attrs.update({"SALES_BRANCH_CODE": ("SALES_BRANCH_CODE", "SALES_OFFICE_CODE"),
                  "SALES_OFFICE_CODE": (None, "SALES_OFFICE_CODE"), "MANAGER_CODE": (None, "MANAGER_CODE")})
    if latest_only:
        return merge_twins(a.drop(SNAPSHOT), b.drop(SNAPSHOT), "SALES_STAFF_CODE", "SALES_REPRESENTATIVE_CODE", attrs,
                           "EMPLOYEE_CODE", "PK_SALES_STAFF", "PK_SALES_REPRESENTATIVE")
    return merge_twins(a, b, "SALES_STAFF_CODE", "SALES_REPRESENTATIVE_CODE", attrs, "EMPLOYEE_CODE",
                       "PK_SALES_STAFF", "PK_SALES_REPRESENTATIVE", extra_keys=(SNAPSHOT,))


def merge_employee_twins(spark: SparkSession, src: str) -> DataFrame:
    """One row per employee of the latest extracts, the sales system winning conflicts."""
    return employee_states(spark, src, latest_only=True).select(
        "EMPLOYEE_CODE", *EMPLOYEE_TEXT, "SALES_BRANCH_CODE", "SALES_OFFICE_CODE", "MANAGER_CODE",
        "PK_SALES_STAFF", "PK_SALES_REPRESENTATIVE")


def rep_states(spark: SparkSession, src: str) -> DataFrame:
    """Merged employees per extract date with the columns that the representative dimension tracks."""
    return employee_states(spark, src).select(
        "EMPLOYEE_CODE", SNAPSHOT, *[c for c in EMPLOYEE_TEXT if c != "DATE_HIRED"],
        parse_text_date("DATE_HIRED").alias("DATE_HIRED"),
        F.col("SALES_OFFICE_CODE").cast("string").alias("SALES_OFFICE_CODE"), "MANAGER_CODE",
        F.col("SALES_BRANCH_CODE").cast("string").alias("PK_SALES_BRANCH"))


def rep_versions(spark: SparkSession, src: str, before: dt.date | None = None) -> DataFrame:
    """Type 2 versions of merged employees with their surrogate key, over all extracts (or those
    dated before ``before``)."""
    v = build_versions(dated_before(rep_states(spark, src), before), "EMPLOYEE_CODE", SNAPSHOT, REP_TRACKED,
                       dates=dated_before(extract_dates(spark, src, "sales_staff", "sales_representative"), before))
    return number_versions(v, "EMPLOYEE_CODE", "SALES_REPRESENTATIVE_SK")


def apply_rep_extract(spark: SparkSession, src: str, previous: DataFrame, as_of: dt.date) -> DataFrame:
    """Apply the staff extracts dated ``as_of`` to previous representative versions."""
    extract = rep_states(spark, src).where(F.col(SNAPSHOT) == F.lit(as_of)).drop(SNAPSHOT)
    return apply_extract(previous, extract, "EMPLOYEE_CODE", "SALES_REPRESENTATIVE_SK", REP_TRACKED, [], as_of)


def dim_sales_representative(spark: SparkSession, src: str) -> DataFrame:
    """Versioned sales-representative dimension with the unknown row -1."""
    return rep_dimension(spark, rep_versions(spark, src))


def rep_dimension(spark: SparkSession, versions: DataFrame) -> DataFrame:
    """Dimension columns for keyed representative versions, and the unknown row."""
    v = versions.withColumn("PK_SALES_OFFICE", F.col("SALES_OFFICE_CODE")).select(*REP_DIM_COLUMNS)
    unknown = spark.range(1).select(
        F.lit(-1).cast("long").alias("SALES_REPRESENTATIVE_SK"), F.lit(None).cast("long").alias("EMPLOYEE_CODE"),
        *[F.lit(None).cast("string").alias(c) for c in EMPLOYEE_TEXT if c != "DATE_HIRED"],
        F.lit(None).cast(DateType()).alias("DATE_HIRED"), F.lit(None).cast("string").alias("SALES_OFFICE_CODE"),
        F.lit(None).cast("long").alias("MANAGER_CODE"), F.lit(None).cast("string").alias("PK_SALES_OFFICE"),
        F.lit(None).cast("string").alias("PK_SALES_BRANCH"), F.lit(OPEN_FROM).alias("VALID_FROM"),
        F.lit(None).cast(DateType()).alias("VALID_TILL"))
    return v.unionByName(unknown)


def dim_sales_branch(spark: SparkSession, src: str) -> DataFrame:
    """Versioned branch dimension. No branch or office table is extracted, so a branch is the code
    that staff and representatives name (SALES_BRANCH_CODE, SALES_OFFICE_CODE) in each extract;
    a branch opens when first named and closes when no extract names it any more."""
    st = read_table(spark, src, "sales_staff").select(F.col("SALES_BRANCH_CODE").alias("B"), SNAPSHOT,
                                                      F.lit(True).alias("_b"), F.lit(None).cast("boolean").alias("_o"))
    rp = read_table(spark, src, "sales_representative").select(F.col("SALES_OFFICE_CODE").alias("B"), SNAPSHOT,
                                                               F.lit(None).cast("boolean").alias("_b"), F.lit(True).alias("_o"))
    dates = st.select(SNAPSHOT).unionByName(rp.select(SNAPSHOT))
    named = st.unionByName(rp).where(F.col("B").isNotNull()).groupBy("B", SNAPSHOT).agg(
        F.max("_b").alias("_b"), F.max("_o").alias("_o"))
    states = named.select("B", SNAPSHOT, F.when(F.col("_b"), F.col("B").cast("string")).alias("PK_SALES_BRANCH"),
                          F.when(F.col("_o"), F.col("B").cast("string")).alias("PK_SALES_OFFICE"))
    v = build_versions(states, "B", SNAPSHOT, ["PK_SALES_BRANCH", "PK_SALES_OFFICE"], dates=dates)
    keyed = number_versions(v, "B", "SALES_BRANCH_SK")
    unknown = spark.range(1).select(F.lit(-1).cast("long").alias("SALES_BRANCH_SK"), F.lit(None).cast("long").alias("B"),
                                    F.lit(None).cast("string").alias("PK_SALES_BRANCH"), F.lit(None).cast("string").alias("PK_SALES_OFFICE"),
                                    F.lit(OPEN_FROM).alias("VALID_FROM"), F.lit(None).cast(DateType()).alias("VALID_TILL"))
    return keyed.select("SALES_BRANCH_SK", "B", "PK_SALES_BRANCH", "PK_SALES_OFFICE", "VALID_FROM", "VALID_TILL").unionByName(
        unknown).withColumnRenamed("B", "SALES_BRANCH_CODE")


def dim_customer_contact(spark: SparkSession, src: str) -> DataFrame:
    """Contact dimension. No contact table is extracted; contacts are the RETAILER_CONTACT_CODE
    values named on orders, each at the site of its latest order. A contact has a version for every
    version of its site, with the same validity; one whose site is unknown has a single version."""
    h = read_table(spark, src, "order_header").select("RETAILER_CONTACT_CODE", "RETAILER_SITE_CODE",
                                                      parse_text_date("ORDER_DATE").alias("D"), "ORDER_NUMBER")
    latest = h.where(F.col("RETAILER_CONTACT_CODE").isNotNull()).groupBy("RETAILER_CONTACT_CODE").agg(
        F.max_by("RETAILER_SITE_CODE", F.struct(F.col("D"), F.col("ORDER_NUMBER"))).alias("SITE_CODE"))
    return contact_versions(latest, site_version_keys(spark, src))


def contact_versions(contacts: DataFrame, sites: DataFrame) -> DataFrame:
    """Contacts (RETAILER_CONTACT_CODE, SITE_CODE) versioned along with their sites' versions."""
    versions = sites.select("SITE_CODE", "CUSTOMER_STORE_SK", "VALID_FROM", "VALID_TILL")
    c = contacts.join(versions, "SITE_CODE", "left").select(
        F.col("RETAILER_CONTACT_CODE").alias("CUSTOMER_CONTACT_CODE"),
        F.coalesce("CUSTOMER_STORE_SK", F.lit(-1)).cast("long").alias("CUSTOMER_STORE_SK"),
        F.coalesce("VALID_FROM", F.lit(OPEN_FROM)).alias("VALID_FROM"), "VALID_TILL")
    return number_versions(c, "CUSTOMER_CONTACT_CODE", "CUSTOMER_CONTACT_SK").select(
        "CUSTOMER_CONTACT_SK", "CUSTOMER_STORE_SK", "CUSTOMER_CONTACT_CODE", "VALID_FROM", "VALID_TILL")


def dim_product(spark: SparkSession, src: str) -> DataFrame:
    """Product flattened with its type and line code; introduction date parsed."""
    p = read_table(spark, src, "product")
    t = read_table(spark, src, "product_type").select("PRODUCT_TYPE_CODE", "PRODUCT_TYPE_EN", "PRODUCT_LINE_CODE")
    return p.join(t, "PRODUCT_TYPE_CODE", "left").select(
        "PRODUCT_NUMBER", parse_text_date("INTRODUCTION_DATE").alias("INTRODUCTION_DATE"), "PRODUCT_NAME",
        "PRODUCT_TYPE_EN", "PRODUCT_LINE_CODE", "PRODUCT_IMAGE", "LANGUAGE", "DESCRIPTION")


def dim_lookups(spark: SparkSession, src: str) -> DataFrame:
    """Code lists, stacked with a TABLE_NAME: order methods and return reasons as the orders and
    returns use them (no description table is extracted, so descriptions are NULL)."""
    om = read_table(spark, src, "order_header").select(F.col("ORDER_METHOD_CODE").alias("CODE")).where(
        F.col("CODE").isNotNull()).distinct().select(F.lit("order_method").alias("TABLE_NAME"), F.col("CODE").cast("string").alias("CODE"))
    rr = read_table(spark, src, "returned_item").select(F.col("RETURN_REASON_CODE").alias("CODE")).where(
        F.col("CODE").isNotNull()).distinct().select(F.lit("return_reason").alias("TABLE_NAME"), F.col("CODE").cast("string").alias("CODE"))
    return om.unionByName(rr).withColumn("DESCRIPTION", F.lit(None).cast("string"))


# ---------------------------------------------------------------- calendar

def _years_used(spark: SparkSession, src: str) -> DataFrame:
    oy = read_table(spark, src, "order_header").select(F.year(parse_text_date("ORDER_DATE")).alias("Y"))
    ry = read_table(spark, src, "returned_item").select(F.year(parse_text_date("RETURN_DATE")).alias("Y"))
    ty = read_table(spark, src, "sales_target").select(strict_long("SALES_YEAR").alias("Y"))
    iy = read_table(spark, src, "inventory_levels").select(strict_long("INVENTORY_YEAR").alias("Y"))
    fy = read_table(spark, src, "product_forecast").select(strict_long("YEAR").alias("Y"))
    ys = oy.select(F.col("Y").cast("long")).unionByName(ry.select(F.col("Y").cast("long"))).unionByName(ty).unionByName(iy).unionByName(fy)
    return ys.where(F.col("Y").between(1, 9999))


def dim_date(spark: SparkSession, src: str) -> DataFrame:
    """Every day from January 1 of the first year any order, return or feed uses to December 31
    of the last. The row count is bounded by the calendar (366 per year)."""
    bounds = _years_used(spark, src).agg(F.min("Y").alias("lo"), F.max("Y").alias("hi")).where(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence(F.make_date(F.col("lo").cast("int"), F.lit(1), F.lit(1)),
                                              F.make_date(F.col("hi").cast("int"), F.lit(12), F.lit(31)))).alias("FULL_DATE"))
    return days.select("FULL_DATE", F.dayofmonth("FULL_DATE").alias("DAY"), F.month("FULL_DATE").alias("MONTH"),
                       F.year("FULL_DATE").alias("YEAR"), F.quarter("FULL_DATE").alias("QUARTER"))


def dim_month_year(spark: SparkSession, src: str) -> DataFrame:
    """The calendar rolled up to months (with quarter) and years, stacked with a TABLE_NAME."""
    d = dim_date(spark, src)
    months = d.select(F.lit("month_year").alias("TABLE_NAME"), "YEAR", "MONTH", "QUARTER").distinct()
    years = d.select(F.lit("year").alias("TABLE_NAME"), "YEAR", F.lit(None).cast("int").alias("MONTH"),
                     F.lit(None).cast("int").alias("QUARTER")).distinct()
    return months.unionByName(years)


def conform_country(spark: SparkSession, src: str) -> DataFrame:
    """One row per country with its name and sales territory."""
    return countries(spark, src)


CHANGE_COLUMNS = ["ADDRESS1", "ADDRESS2", "CITY", "REGION", "POSTAL_ZONE", "COUNTRY_CODE", "ACTIVE_INDICATOR"]


def site_change_log(spark: SparkSession, src: str) -> DataFrame:
    """Per sales-system site, each attribute whose stored text differs from the previous extract
    date of the table (both extracts must hold the site); NULL equals NULL."""
    rs = read_table(spark, src, "retailer_site").select("RETAILER_SITE_CODE", SNAPSHOT, *CHANGE_COLUMNS).dropDuplicates(
        ["RETAILER_SITE_CODE", SNAPSHOT])
    cal = extract_calendar(rs, SNAPSHOT).select(SNAPSHOT, "_prev_extract")
    cur = rs.join(cal, SNAPSHOT)
    prev = rs.select(F.col("RETAILER_SITE_CODE"), F.col(SNAPSHOT).alias("_prev_extract"),
                     *[F.col(c).alias(f"_old_{c}") for c in CHANGE_COLUMNS])
    j = cur.join(prev, ["RETAILER_SITE_CODE", "_prev_extract"])
    changes = F.array(*[F.struct(F.lit(c).alias("COLUMN_NAME"), F.col(f"_old_{c}").cast("string").alias("OLD_VALUE"),
                                 F.col(c).cast("string").alias("NEW_VALUE")) for c in CHANGE_COLUMNS])
    e = j.select("RETAILER_SITE_CODE", SNAPSHOT, F.explode(changes).alias("_c"))
    return e.where(~F.col("_c.OLD_VALUE").eqNullSafe(F.col("_c.NEW_VALUE"))).select(
        "RETAILER_SITE_CODE", SNAPSHOT, "_c.COLUMN_NAME", "_c.OLD_VALUE", "_c.NEW_VALUE")


def _latest_sql(table: str) -> str:
    return f"(SELECT DISTINCT * FROM {table} WHERE SNAPSHOT_DATE = (SELECT MAX(SNAPSHOT_DATE) FROM {table}))"


MERGE_SITE_TWINS_SQL = f"""
WITH a AS (SELECT * FROM {_latest_sql('retailer_site')}), b AS (SELECT * FROM {_latest_sql('customer_store')})
SELECT COALESCE(a.RETAILER_SITE_CODE, b.CUSTOMER_SITE_CODE) AS SITE_CODE,
  COALESCE({_sql.trimmed('a.ADDRESS1')}, {_sql.trimmed('b.STREET')}) AS ADDRESS1,
  COALESCE({_sql.trimmed('a.ADDRESS2')}, {_sql.trimmed('b.ADDITION')}) AS ADDRESS2,
  COALESCE({_sql.trimmed('a.CITY')}, {_sql.trimmed('b.CITY')}) AS CITY,
  COALESCE({_sql.trimmed('a.REGION')}, {_sql.trimmed('b.STATE')}) AS REGION,
  COALESCE({_sql.trimmed('a.POSTAL_ZONE')}, {_sql.trimmed('b.ZIPCODE')}) AS POSTAL_ZONE,
  COALESCE(a.COUNTRY_CODE, b.COUNTRY_CODE) AS COUNTRY_CODE,
  COALESCE(CASE WHEN a.ACTIVE_INDICATOR = 1 THEN '1' WHEN a.ACTIVE_INDICATOR = 0 THEN '0' END,
           CASE WHEN b.ACTIVE_INDICATOR = 1 THEN '1' WHEN b.ACTIVE_INDICATOR = 0 THEN '0' END) AS ACTIVE_INDICATOR,
  COALESCE(a.RETAILER_CODE, b.CUSTOMER_CODE) AS RETAILER_CODE, a.RETAILER_SITE_CODE AS PK_RETAILER_SITE, b.CUSTOMER_SITE_CODE AS PK_CUSTOMER_STORE
FROM a FULL OUTER JOIN b ON a.RETAILER_SITE_CODE = b.CUSTOMER_SITE_CODE
"""

MERGE_EMPLOYEE_TWINS_SQL = f"""
WITH a AS (SELECT * FROM {_latest_sql('sales_staff')}), b AS (SELECT * FROM {_latest_sql('sales_representative')})
SELECT COALESCE(a.SALES_STAFF_CODE, b.SALES_REPRESENTATIVE_CODE) AS EMPLOYEE_CODE,
  {", ".join(f"COALESCE(a.{c}, b.{c}) AS {c}" for c in EMPLOYEE_TEXT)},
  COALESCE(a.SALES_BRANCH_CODE, b.SALES_OFFICE_CODE) AS SALES_BRANCH_CODE, b.SALES_OFFICE_CODE, b.MANAGER_CODE,
  a.SALES_STAFF_CODE AS PK_SALES_STAFF, b.SALES_REPRESENTATIVE_CODE AS PK_SALES_REPRESENTATIVE
FROM a FULL OUTER JOIN b ON a.SALES_STAFF_CODE = b.SALES_REPRESENTATIVE_CODE
"""

CONFORM_COUNTRY_SQL = """
SELECT CAST(n.n_nationkey AS BIGINT) AS COUNTRY_CODE, n.n_name AS COUNTRY, CAST(n.n_regionkey AS BIGINT) AS SALES_TERRITORY_CODE,
       r.r_name AS TERRITORY_NAME_EN
FROM nation n LEFT JOIN region r ON n.n_regionkey = r.r_regionkey
"""

SCD2_SITE_HISTORY_SQL = f"""
WITH {_sql.SITE_VERSIONS}
SELECT SITE_CODE, {", ".join(SITE_TRACKED)}, VALID_FROM, VALID_TILL FROM site_versions
"""

SITE_SURROGATE_KEYS_SQL = f"""
WITH {_sql.SITE_VERSIONS}
SELECT SITE_CODE, VALID_FROM, SK AS CUSTOMER_STORE_SK FROM site_keys
UNION ALL SELECT NULL, DATE '1900-01-01', -1
"""

DIM_CUSTOMER_SITE_SQL = f"""
WITH {_sql.SITE_VERSIONS}
SELECT k.SK AS CUSTOMER_STORE_SK, k.ADDRESS1, k.ADDRESS2, k.CITY, k.REGION, k.POSTAL_ZONE, n.n_name AS COUNTRY,
       r.r_name AS TERRITORY_NAME_EN, k.ACTIVE_INDICATOR, k.PK_RETAILER_SITE, k.PK_CUSTOMER_STORE, k.VALID_FROM, k.VALID_TILL
FROM site_keys k LEFT JOIN nation n ON k.COUNTRY_CODE = n.n_nationkey LEFT JOIN region r ON n.n_regionkey = r.r_regionkey
UNION ALL SELECT -1, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, DATE '1900-01-01', NULL
"""

DIM_SALES_REPRESENTATIVE_SQL = f"""
WITH {_sql.REP_VERSIONS}
SELECT SK AS SALES_REPRESENTATIVE_SK, EMPLOYEE_CODE, {", ".join(c for c in EMPLOYEE_TEXT)}, SALES_OFFICE_CODE, MANAGER_CODE,
       SALES_OFFICE_CODE AS PK_SALES_OFFICE, PK_SALES_BRANCH, VALID_FROM, VALID_TILL
FROM rep_keys
UNION ALL SELECT -1, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, DATE '1900-01-01', NULL
"""

DIM_PRODUCT_SQL = f"""
SELECT p.PRODUCT_NUMBER, {_sql.text_date('p.INTRODUCTION_DATE')} AS INTRODUCTION_DATE, p.PRODUCT_NAME, t.PRODUCT_TYPE_EN,
       t.PRODUCT_LINE_CODE, p.PRODUCT_IMAGE, p.LANGUAGE, p.DESCRIPTION
FROM product p LEFT JOIN product_type t ON p.PRODUCT_TYPE_CODE = t.PRODUCT_TYPE_CODE
"""

_YEARS_SQL = f"""years AS (
  SELECT Y FROM (
    SELECT year({_sql.text_date('ORDER_DATE')}) AS Y FROM order_header
    UNION ALL SELECT year({_sql.text_date('RETURN_DATE')}) FROM returned_item
    UNION ALL SELECT {_sql.strict_long('SALES_YEAR')} FROM sales_target
    UNION ALL SELECT {_sql.strict_long('INVENTORY_YEAR')} FROM inventory_levels
    UNION ALL SELECT {_sql.strict_long('YEAR')} FROM product_forecast) WHERE Y BETWEEN 1 AND 9999
), cal AS (
  SELECT CAST(d AS DATE) AS FULL_DATE FROM (SELECT MIN(Y) AS lo, MAX(Y) AS hi FROM years) b,
    generate_series(make_date(CAST(b.lo AS INTEGER), 1, 1), make_date(CAST(b.hi AS INTEGER), 12, 31), INTERVAL 1 DAY) AS g(d)
)"""

DIM_DATE_SQL = f"""
WITH {_YEARS_SQL}
SELECT FULL_DATE, CAST(day(FULL_DATE) AS INTEGER) AS DAY, CAST(month(FULL_DATE) AS INTEGER) AS MONTH,
       CAST(year(FULL_DATE) AS INTEGER) AS YEAR, CAST(quarter(FULL_DATE) AS INTEGER) AS QUARTER
FROM cal
"""

DIM_MONTH_YEAR_SQL = f"""
WITH {_YEARS_SQL}
SELECT DISTINCT 'month_year' AS TABLE_NAME, CAST(year(FULL_DATE) AS INTEGER) AS YEAR, CAST(month(FULL_DATE) AS INTEGER) AS MONTH,
       CAST(quarter(FULL_DATE) AS INTEGER) AS QUARTER FROM cal
UNION ALL SELECT DISTINCT 'year', CAST(year(FULL_DATE) AS INTEGER), NULL, NULL FROM cal
"""

SITE_CHANGE_LOG_SQL = """
WITH rs AS (SELECT DISTINCT RETAILER_SITE_CODE, SNAPSHOT_DATE, ADDRESS1, ADDRESS2, CITY, REGION, POSTAL_ZONE,
                   CAST(COUNTRY_CODE AS VARCHAR) AS COUNTRY_CODE, CAST(ACTIVE_INDICATOR AS VARCHAR) AS ACTIVE_INDICATOR FROM retailer_site),
d AS (SELECT SNAPSHOT_DATE, lag(SNAPSHOT_DATE) OVER (ORDER BY SNAPSHOT_DATE) AS PREV FROM (SELECT DISTINCT SNAPSHOT_DATE FROM retailer_site)),
pairs AS (SELECT c.*, p.ADDRESS1 AS o1, p.ADDRESS2 AS o2, p.CITY AS o3, p.REGION AS o4, p.POSTAL_ZONE AS o5, p.COUNTRY_CODE AS o6,
                 p.ACTIVE_INDICATOR AS o7
          FROM rs c JOIN d ON c.SNAPSHOT_DATE = d.SNAPSHOT_DATE JOIN rs p ON p.RETAILER_SITE_CODE = c.RETAILER_SITE_CODE AND p.SNAPSHOT_DATE = d.PREV),
u AS (
  SELECT RETAILER_SITE_CODE, SNAPSHOT_DATE, 'ADDRESS1' AS COLUMN_NAME, o1 AS OLD_VALUE, ADDRESS1 AS NEW_VALUE FROM pairs
  UNION ALL SELECT RETAILER_SITE_CODE, SNAPSHOT_DATE, 'ADDRESS2', o2, ADDRESS2 FROM pairs
  UNION ALL SELECT RETAILER_SITE_CODE, SNAPSHOT_DATE, 'CITY', o3, CITY FROM pairs
  UNION ALL SELECT RETAILER_SITE_CODE, SNAPSHOT_DATE, 'REGION', o4, REGION FROM pairs
  UNION ALL SELECT RETAILER_SITE_CODE, SNAPSHOT_DATE, 'POSTAL_ZONE', o5, POSTAL_ZONE FROM pairs
  UNION ALL SELECT RETAILER_SITE_CODE, SNAPSHOT_DATE, 'COUNTRY_CODE', o6, COUNTRY_CODE FROM pairs
  UNION ALL SELECT RETAILER_SITE_CODE, SNAPSHOT_DATE, 'ACTIVE_INDICATOR', o7, ACTIVE_INDICATOR FROM pairs)
SELECT * FROM u WHERE OLD_VALUE IS DISTINCT FROM NEW_VALUE
"""


# Age bands of the customer-site dimension, youngest first, as (lower age, upper age).
AGE_BANDS = [(0, 20), (21, 30), (31, 40), (41, 50), (51, 60), (61, 70)]


def pivot_age_bands(demographic: DataFrame, age_group: DataFrame) -> DataFrame:
    """Sales share per age group turned into one column per band for each headquarters.

    ``demographic``: CUSTOMER_CODEMR, AGE_GROUP_CODE, SALES_PERCENT; ``age_group``: AGE_GROUP_CODE,
    UPPER_AGE, LOWER_AGE. Output: CUSTOMER_CODEMR and AGE0_20 ... AGE61_70, NULL for an absent band.
    The pivot values are fixed, so Spark needs no extra pass to find them."""
    names = [f"AGE{lo}_{hi}" for lo, hi in AGE_BANDS]
    bands = age_group.select("AGE_GROUP_CODE", F.concat(F.lit("AGE"), F.col("LOWER_AGE").cast("string"), F.lit("_"),
                                                        F.col("UPPER_AGE").cast("string")).alias("BAND"))
    j = demographic.join(F.broadcast(bands), "AGE_GROUP_CODE", "left")
    return j.groupBy("CUSTOMER_CODEMR").pivot("BAND", names).agg(F.sum("SALES_PERCENT"))
