"""Text dates as the source systems write them.

Accepted shapes, after removing surrounding white space: ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss``
(the time is dropped) and ``dd-MM-yyyy``. Only real calendar dates parse (2021-02-29 does not);
anything else, including empty text, becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwforge.functions.util import as_col

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DAY_FIRST_DATE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"


def trim_ws(c) -> Column:
    """Remove surrounding white space of any kind (Spark's ``trim`` only strips spaces)."""
    return F.regexp_replace(as_col(c), r"^\s+|\s+$", "")


def parse_text_date(c) -> Column:
    """Parse a source-system text date into a DATE, NULL when it is not one."""
    t = trim_ws(c)
    return (
        F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(ISO_DATE_TIME), F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss"))))
        .when(t.rlike(DAY_FIRST_DATE), F.try_to_date(t, "dd-MM-yyyy"))
    )


def date_parts(date_col: str, prefix: str) -> list[Column]:
    """Day of month, month and year of a DATE column as ``{prefix}_DAY/_MONTH/_YEAR``."""
    d = F.col(date_col)
    return [
        F.dayofmonth(d).alias(f"{prefix}_DAY"),
        F.month(d).alias(f"{prefix}_MONTH"),
        F.year(d).alias(f"{prefix}_YEAR"),
    ]
