"""Integer cells of the CSV feeds, which arrive as text.

A cell holds an integer when, after removing surrounding white space, it is an optional minus
sign followed by ASCII digits whose value fits in 64 bits. Blank cells and any other text
(``x``, ``3.7``, ``1e3``, ``NaN``, ``-``) are not integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwforge.functions.dates import trim_ws
from dwforge.functions.util import as_col

INTEGER_TEXT = r"^-?[0-9]+$"


def strict_long(c) -> Column:
    """The cell as BIGINT, NULL when it is not a valid integer cell."""
    t = trim_ws(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def is_strict_long(c) -> Column:
    """True when the cell is a valid integer cell; false for NULL and every other text."""
    return F.coalesce(strict_long(c).isNotNull(), F.lit(False))


def cell_text(c) -> Column:
    """The cell as found, with NULL shown as the empty cell."""
    return F.coalesce(as_col(c).cast("string"), F.lit(""))
