"""Column expressions shared by the jobs. All run inside the JVM (whole-stage codegen) except
``name_key``, a vectorised pandas helper for Unicode normalisation that Spark lacks."""

from dwforge.functions.cells import strict_long, is_strict_long
from dwforge.functions.dates import parse_text_date, trim_ws
from dwforge.functions.money import MONEY, RATE, TOTAL, cents, line_measure_columns, turnover, profit, margin, discount

__all__ = [
    "strict_long", "is_strict_long", "parse_text_date", "trim_ws", "MONEY", "RATE", "TOTAL", "cents",
    "line_measure_columns", "turnover", "profit", "margin", "discount",
]
