"""Shared expressions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from dwforge.functions.cells import is_strict_long, strict_long
from dwforge.functions.dates import parse_text_date
from dwforge.functions.money import line_measure_columns
from dwforge.functions.text import normalise_name, name_key


def test_text_dates(spark):
    cases = [("2020-02-29", dt.date(2020, 2, 29)), ("2021-02-29", None), (" 2019-01-05\t", dt.date(2019, 1, 5)),
             ("01-02-2019", dt.date(2019, 2, 1)), ("2019-01-01 00:00:00", dt.date(2019, 1, 1)),
             ("2019-01-01 25:00:00", None), ("0000-00-00", None), ("n/a", None), ("", None), (None, None),
             ("2019-1-1", None), ("31-04-2020", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_text_date("s")).collect()]
    assert got == [e for _, e in cases]


def test_integer_cells(spark):
    cases = [("12", 12), (" 12", 12), ("-3", -3), ("x", None), ("3.7", None), ("1e3", None), ("NaN", None),
             ("-", None), ("", None), (None, None), ("9223372036854775807", 9223372036854775807),
             ("9223372036854775808", None), ("+5", None), ("007", 7)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    rows = df.select(strict_long("s"), is_strict_long("s")).collect()
    assert [r[0] for r in rows] == [e for _, e in cases]
    assert [r[1] for r in rows] == [e is not None for _, e in cases]


def test_line_measures(spark):
    df = spark.createDataFrame([(3, 6.0, 10.0, 9.0), (2, 1.0, 0.0, 1.0), (None, 1.0, 2.0, 1.5), (1, 531.8249999999999, 600.0, 600.0),
                                (4, 12.345, 20.0, 19.999999999)], "QUANTITY bigint, UNIT_COST double, UNIT_PRICE double, UNIT_SALE_PRICE double")
    rows = df.select("QUANTITY", *line_measure_columns()).collect()
    first = rows[0].asDict()
    assert (first["TURNOVER"], first["PROFIT"], first["MARGIN"], first["DISCOUNT"]) == (
        Decimal("27.00"), Decimal("9.00"), Decimal("3.00"), Decimal("0.1000"))
    assert rows[1]["DISCOUNT"] is None
    assert rows[2]["TURNOVER"] is None and rows[2]["MARGIN"] == Decimal("0.50")
    assert rows[3]["UNIT_COST"] == Decimal("531.82")
    assert rows[4]["UNIT_COST"] == Decimal("12.35") and rows[4]["UNIT_SALE_PRICE"] == Decimal("20.00")


def test_name_key_laws(spark):
    # made-up retailer names for the test
    variants = ["Caf\u00e9 Sport", "  CAF\u00c9   sport ", "Cafe\u0301 Sport", "caf\u00e9\tsport"]
    assert len({normalise_name(v) for v in variants}) == 1
    assert normalise_name("Straße") == normalise_name("STRASSE")
    assert normalise_name("   ") == ""
    df = spark.createDataFrame([(v,) for v in variants] + [(None,)], "n string")
    keys = {r[0] for r in df.select(name_key("n")).collect()}
    assert keys == {"café sport", None}
