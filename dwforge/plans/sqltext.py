"""Reference SQL fragments (DuckDB dialect) used to state what the jobs return.

Tests run a job and the matching reference SQL over the same source tables (registered as views
under their table names) and compare the rows. The fragments restate the shared rules: text
dates, prices rounded half up to cents (of the decimal the double prints as) and valid integer
cells.
"""

from __future__ import annotations


def trimmed(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def text_date(expr: str) -> str:
    t = trimmed(expr)
    return (
        f"(CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
        f"THEN CAST(try_strptime({t}, '%Y-%m-%d %H:%M:%S') AS DATE) "
        f"WHEN regexp_matches({t}, '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}$') THEN CAST(try_strptime({t}, '%d-%m-%Y') AS DATE) END)"
    )


def cents(expr: str) -> str:
    return f"TRY_CAST(round(TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)), 2) AS DECIMAL(15,2))"


def strict_long(expr: str) -> str:
    t = trimmed(expr)
    return f"(CASE WHEN regexp_matches({t}, '^-?[0-9]+$') THEN TRY_CAST({t} AS BIGINT) END)"


def turnover(q: str = "d.QUANTITY", s: str = "d.UNIT_SALE_PRICE") -> str:
    return f"TRY_CAST({q} * {cents(s)} AS DECIMAL(15,2))"


def profit(q: str = "d.QUANTITY", s: str = "d.UNIT_SALE_PRICE", c: str = "d.UNIT_COST") -> str:
    return f"TRY_CAST({q} * ({cents(s)} - {cents(c)}) AS DECIMAL(15,2))"


DATED_ORDERS = f"""dated_orders AS (
  SELECT h.*, {text_date('h.ORDER_DATE')} AS ODATE FROM order_header h
), dated_orders_ok AS (
  SELECT *, CAST(year(ODATE) AS INTEGER) AS ORDER_YEAR, CAST(month(ODATE) AS INTEGER) AS ORDER_MONTH
  FROM dated_orders WHERE ODATE IS NOT NULL
)"""

DATED_LINES = DATED_ORDERS + f""", dated_lines AS (
  SELECT d.*, o.RETAILER_SITE_CODE, o.SALES_STAFF_CODE, o.SALES_BRANCH_CODE, o.ORDER_METHOD_CODE,
         o.ODATE AS ORDER_DATE_D, o.ORDER_YEAR, o.ORDER_MONTH,
         {turnover()} AS TURNOVER, {profit()} AS PROFIT
  FROM order_details d JOIN dated_orders_ok o ON d.ORDER_NUMBER = o.ORDER_NUMBER
)"""

SITE_COUNTRY = """site_country AS (
  SELECT COALESCE(a.SITE_CODE, b.SITE_CODE) AS SITE_CODE, COALESCE(a.V, b.V) AS COUNTRY_CODE FROM
    (SELECT RETAILER_SITE_CODE AS SITE_CODE, arg_max(COUNTRY_CODE, SNAPSHOT_DATE) AS V FROM retailer_site
      WHERE COUNTRY_CODE IS NOT NULL GROUP BY 1) a
    FULL OUTER JOIN
    (SELECT CUSTOMER_SITE_CODE AS SITE_CODE, arg_max(COUNTRY_CODE, SNAPSHOT_DATE) AS V FROM customer_store
      WHERE COUNTRY_CODE IS NOT NULL GROUP BY 1) b
    ON a.SITE_CODE = b.SITE_CODE
), site_territory AS (
  SELECT s.SITE_CODE, n.n_name AS COUNTRY, r.r_name AS TERRITORY_NAME_EN
  FROM site_country s LEFT JOIN nation n ON s.COUNTRY_CODE = n.n_nationkey
  LEFT JOIN region r ON n.n_regionkey = r.r_regionkey
)"""

PRODUCT_LINES = """product_lines AS (
  SELECT p.PRODUCT_NUMBER, t.PRODUCT_LINE_CODE FROM product p LEFT JOIN product_type t ON p.PRODUCT_TYPE_CODE = t.PRODUCT_TYPE_CODE
)"""

SITE_RETAILER = """site_retailer AS (
  SELECT COALESCE(a.SITE_CODE, b.SITE_CODE) AS SITE_CODE, COALESCE(a.V, b.V) AS RETAILER_CODE FROM
    (SELECT RETAILER_SITE_CODE AS SITE_CODE, arg_max(RETAILER_CODE, SNAPSHOT_DATE) AS V FROM retailer_site
      WHERE RETAILER_CODE IS NOT NULL GROUP BY 1) a
    FULL OUTER JOIN
    (SELECT CUSTOMER_SITE_CODE AS SITE_CODE, arg_max(CUSTOMER_CODE, SNAPSHOT_DATE) AS V FROM customer_store
      WHERE CUSTOMER_CODE IS NOT NULL GROUP BY 1) b
    ON a.SITE_CODE = b.SITE_CODE
)"""


def valid_feed(feed: str, name: str, int_cols: list[str], other_cols: list[str] = ()) -> str:
    """CTE ``name``: distinct raw rows of a feed whose integer cells are valid, typed."""
    typed = ", ".join([f"{strict_long(c)} AS {c}" for c in int_cols] + list(other_cols))
    ok = " AND ".join(f"{strict_long(c)} IS NOT NULL" for c in int_cols)
    return f"{name} AS (SELECT {typed} FROM (SELECT DISTINCT * FROM {feed}) WHERE {ok})"


def _flag(c: str) -> str:
    return f"(CASE WHEN {c} = 1 THEN '1' WHEN {c} = 0 THEN '0' END)"


SITE_STATES = f"""rs AS (
  SELECT DISTINCT RETAILER_SITE_CODE AS K, SNAPSHOT_DATE AS D, RETAILER_CODE,
    {trimmed('ADDRESS1')} AS ADDRESS1, {trimmed('ADDRESS2')} AS ADDRESS2, {trimmed('CITY')} AS CITY,
    {trimmed('REGION')} AS REGION, {trimmed('POSTAL_ZONE')} AS POSTAL_ZONE, COUNTRY_CODE, {_flag('ACTIVE_INDICATOR')} AS ACTIVE_INDICATOR
  FROM retailer_site
), cs AS (
  SELECT DISTINCT CUSTOMER_SITE_CODE AS K, SNAPSHOT_DATE AS D, CUSTOMER_CODE,
    {trimmed('STREET')} AS ADDRESS1, {trimmed('ADDITION')} AS ADDRESS2, {trimmed('CITY')} AS CITY,
    {trimmed('STATE')} AS REGION, {trimmed('ZIPCODE')} AS POSTAL_ZONE, COUNTRY_CODE, {_flag('ACTIVE_INDICATOR')} AS ACTIVE_INDICATOR
  FROM customer_store
), site_states AS (
  SELECT COALESCE(rs.K, cs.K) AS SITE_CODE, COALESCE(rs.D, cs.D) AS D,
    COALESCE(rs.ADDRESS1, cs.ADDRESS1) AS ADDRESS1, COALESCE(rs.ADDRESS2, cs.ADDRESS2) AS ADDRESS2,
    COALESCE(rs.CITY, cs.CITY) AS CITY, COALESCE(rs.REGION, cs.REGION) AS REGION,
    COALESCE(rs.POSTAL_ZONE, cs.POSTAL_ZONE) AS POSTAL_ZONE, COALESCE(rs.COUNTRY_CODE, cs.COUNTRY_CODE) AS COUNTRY_CODE,
    COALESCE(rs.ACTIVE_INDICATOR, cs.ACTIVE_INDICATOR) AS ACTIVE_INDICATOR,
    COALESCE(rs.RETAILER_CODE, cs.CUSTOMER_CODE) AS RETAILER_CODE, rs.K AS PK_RETAILER_SITE, cs.K AS PK_CUSTOMER_STORE
  FROM rs FULL OUTER JOIN cs ON rs.K = cs.K AND rs.D = cs.D
)"""

SITE_ATTRS = ["ADDRESS1", "ADDRESS2", "CITY", "REGION", "POSTAL_ZONE", "COUNTRY_CODE", "ACTIVE_INDICATOR"]


def versions(states: str, key: str, attrs: list[str], carried: list[str], dates_sql: str, prefix: str) -> str:
    """CTEs ``{prefix}_versions`` (key, attrs, carried, VALID_FROM, VALID_TILL) and
    ``{prefix}_keys`` (adds SK numbered by VALID_FROM then key) from per-date states with date D."""
    lags = ", ".join(f"lag({a}) OVER w AS p_{a}" for a in attrs)
    same = " AND ".join(f"{a} IS NOT DISTINCT FROM p_{a}" for a in attrs)
    picks = ", ".join(f"arg_min_null({c}, D) AS {c}" for c in attrs + carried)
    cols = ", ".join(attrs + carried)
    return f"""{prefix}_dates AS (
  SELECT D, lead(D) OVER (ORDER BY D) AS NXT, lag(D) OVER (ORDER BY D) AS PRV, min(D) OVER () AS FIRST_D
  FROM ({dates_sql})
), {prefix}_lagged AS (
  SELECT s.*, dd.NXT, dd.PRV, dd.FIRST_D, lag(s.D) OVER w AS PD, {lags}
  FROM {states} s JOIN {prefix}_dates dd ON s.D = dd.D
  WINDOW w AS (PARTITION BY s.{key} ORDER BY s.D)
), {prefix}_numbered AS (
  SELECT *, SUM(CASE WHEN PD IS NULL OR PD <> PRV OR NOT ({same}) THEN 1 ELSE 0 END)
    OVER (PARTITION BY {key} ORDER BY D ROWS UNBOUNDED PRECEDING) AS VER
  FROM {prefix}_lagged
), {prefix}_grouped AS (
  SELECT {key}, VER, min(D) AS OPENED, max(D) AS LAST_SEEN, min(FIRST_D) AS FIRST_D, {picks}
  FROM {prefix}_numbered GROUP BY {key}, VER
), {prefix}_versions AS (
  SELECT g.{key}, {", ".join("g." + c for c in attrs + carried)},
    CASE WHEN g.OPENED = g.FIRST_D THEN DATE '1900-01-01' ELSE g.OPENED END AS VALID_FROM, dd.NXT AS VALID_TILL
  FROM {prefix}_grouped g JOIN {prefix}_dates dd ON g.LAST_SEEN = dd.D
), {prefix}_keys AS (
  SELECT *, CAST(row_number() OVER (ORDER BY VALID_FROM, {key}) AS BIGINT) AS SK FROM {prefix}_versions
)"""


SITE_VERSIONS = SITE_STATES + ", " + versions(
    "site_states", "SITE_CODE", SITE_ATTRS, ["PK_RETAILER_SITE", "PK_CUSTOMER_STORE"],
    "SELECT SNAPSHOT_DATE AS D FROM retailer_site UNION SELECT SNAPSHOT_DATE FROM customer_store", "site")

EMPLOYEE_TEXT = ["FIRST_NAME", "LAST_NAME", "POSITION_EN", "WORK_PHONE", "EXTENSION", "FAX", "EMAIL", "DATE_HIRED"]

EMPLOYEE_STATES = f"""st AS (SELECT DISTINCT * FROM sales_staff), rp AS (SELECT DISTINCT * FROM sales_representative),
employee_states AS (
  SELECT COALESCE(st.SALES_STAFF_CODE, rp.SALES_REPRESENTATIVE_CODE) AS EMPLOYEE_CODE, COALESCE(st.SNAPSHOT_DATE, rp.SNAPSHOT_DATE) AS D,
    {", ".join(f"COALESCE(st.{c}, rp.{c}) AS {c}" for c in EMPLOYEE_TEXT if c != "DATE_HIRED")},
    {text_date('COALESCE(st.DATE_HIRED, rp.DATE_HIRED)')} AS DATE_HIRED,
    CAST(rp.SALES_OFFICE_CODE AS VARCHAR) AS SALES_OFFICE_CODE, rp.MANAGER_CODE,
    CAST(COALESCE(st.SALES_BRANCH_CODE, rp.SALES_OFFICE_CODE) AS VARCHAR) AS PK_SALES_BRANCH
  FROM st FULL OUTER JOIN rp ON st.SALES_STAFF_CODE = rp.SALES_REPRESENTATIVE_CODE AND st.SNAPSHOT_DATE = rp.SNAPSHOT_DATE
)"""

REP_ATTRS = EMPLOYEE_TEXT + ["SALES_OFFICE_CODE", "MANAGER_CODE", "PK_SALES_BRANCH"]

REP_VERSIONS = EMPLOYEE_STATES + ", " + versions(
    "employee_states", "EMPLOYEE_CODE", REP_ATTRS, [],
    "SELECT SNAPSHOT_DATE AS D FROM sales_staff UNION SELECT SNAPSHOT_DATE FROM sales_representative", "rep")


def discount(p: str = "d.UNIT_PRICE", s: str = "d.UNIT_SALE_PRICE") -> str:
    """(P - S) / P half up to 4 places, in integer cents so no floating point division is used."""
    pc = f"CAST({cents(p)} * 100 AS BIGINT)"
    sc = f"CAST({cents(s)} * 100 AS BIGINT)"
    n = f"(({pc} - {sc}) * 10000)"
    q = f"(sign({n}) * sign({pc}) * ((2 * abs({n}) + abs({pc})) // (2 * abs({pc}))))"
    return f"(CASE WHEN {pc} <> 0 THEN CAST(CAST({q} AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(10,4)) END)"


def margin(s: str = "d.UNIT_SALE_PRICE", c: str = "d.UNIT_COST") -> str:
    return f"TRY_CAST({cents(s)} - {cents(c)} AS DECIMAL(15,2))"
