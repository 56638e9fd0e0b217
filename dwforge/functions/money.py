"""Exact money arithmetic for order lines.

Source prices are doubles with float noise; they are first rounded half up to cents as
DECIMAL(15,2) (the decimal value the double prints as, so 12.345 becomes 12.35). Measures:

  TURNOVER = QUANTITY x UNIT_SALE_PRICE
  PROFIT   = QUANTITY x (UNIT_SALE_PRICE - UNIT_COST)
  MARGIN   = UNIT_SALE_PRICE - UNIT_COST
  DISCOUNT = (UNIT_PRICE - UNIT_SALE_PRICE) / UNIT_PRICE, half up to 4 places, NULL when the
             list price is 0

A NULL input gives a NULL measure; a value that overflows its declared decimal is NULL too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from dwforge.functions.util import as_col

MONEY = DecimalType(15, 2)
RATE = DecimalType(10, 4)
TOTAL = DecimalType(25, 2)


def cents(c) -> Column:
    """A double price rounded half up to cents."""
    return as_col(c).try_cast(MONEY)


def turnover(quantity="QUANTITY", sale_price="UNIT_SALE_PRICE", kind=TOTAL) -> Column:
    """A line's turnover, by default wide enough to be summed without losing large lines."""
    return (as_col(quantity) * cents(sale_price)).try_cast(kind)


def margin(sale_price="UNIT_SALE_PRICE", cost="UNIT_COST") -> Column:
    return (cents(sale_price) - cents(cost)).try_cast(MONEY)


def profit(quantity="QUANTITY", sale_price="UNIT_SALE_PRICE", cost="UNIT_COST", kind=TOTAL) -> Column:
    return (as_col(quantity) * (cents(sale_price) - cents(cost))).try_cast(kind)


def discount(list_price="UNIT_PRICE", sale_price="UNIT_SALE_PRICE") -> Column:
    p = cents(list_price)
    ratio = F.try_divide(p - cents(sale_price), F.when(p != 0, p))
    return F.round(ratio, 4).try_cast(RATE)


def line_measure_columns() -> list[Column]:
    """The typed prices and four measures of an order line, in warehouse names."""
    return [
        cents("UNIT_COST").alias("UNIT_COST"),
        cents("UNIT_PRICE").alias("UNIT_PRICE"),
        cents("UNIT_SALE_PRICE").alias("UNIT_SALE_PRICE"),
        turnover(kind=MONEY).alias("TURNOVER"),
        profit(kind=MONEY).alias("PROFIT"),
        margin().alias("MARGIN"),
        discount().alias("DISCOUNT"),
    ]
