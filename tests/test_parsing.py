"""Golden cases for the cell parsers and week labels."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from epilake.functions.parsing import (
    parse_double,
    parse_iso_day,
    parse_long,
    parse_percentage,
    parse_plain_decimal,
    round_half_away,
)
from epilake.functions.weeks import iso_label_monday, iso_week_label


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_parse_long(spark):
    got = _one(spark, ["12", "-339", "+5", "12.0", "1 204", "NA", "-", "", None, " 12", "99999999999999999999"], parse_long)
    assert got == [12, -339, 5, None, None, None, None, None, None, None, None]


def test_parse_double(spark):
    got = _one(spark, ["2.644", "0.000", "NaN", "", None, "NA", "1e5", ".5"], parse_double)
    assert got[:2] == [2.644, 0.0]
    assert got[2] != got[2]
    assert got[3:] == [None, None, None, None, 0.5]


def test_parse_iso_day(spark):
    got = _one(spark, ["2021-03-26", "2020-02-30", "31/12/2021", "2020-1-5", "", None], parse_iso_day)
    assert got == [dt.date(2021, 3, 26), None, None, None, None, None]


def test_percentage_cleaning(spark):
    got = _one(spark, ["15.6 ", "15.6 bp", "15.675", "100.0", ": ", "7.1 P", "", "12.673 p"], parse_percentage)
    assert got == [Decimal("15.60"), Decimal("15.60"), Decimal("15.68"), None, None, None, None, Decimal("12.67")]


def test_plain_decimal_and_rounding(spark):
    got = _one(spark, ["12", "12.0", "12.5", "-2.5", "<5", "NA", ""], lambda c: round_half_away(parse_plain_decimal(c)))
    assert got == [12, 12, 13, -3, None, None, None]


def test_iso_week_labels(spark):
    days = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2019, 12, 30),), (dt.date(2020, 12, 31),)], "d date")
    assert [r[0] for r in days.select(iso_week_label(F.col("d"))).collect()] == ["2020-W53", "2020-W01", "2020-W53"]


def test_iso_label_monday(spark):
    got = _one(spark, ["2020-W01", "2020-W53", "2021-W53", "2020-W7", "2021W05", "2018-W50", None], iso_label_monday)
    assert got == [dt.date(2019, 12, 30), dt.date(2020, 12, 28), None, None, None, dt.date(2018, 12, 10), None]


def test_hospital_cast_to_schema_rounds_to_one_decimal(spark):
    from epilake.plans.hospital import cast_to_schema
    from epilake.schemas import HOSPITAL_COLUMNS

    schema = ", ".join(f"{c} string" for c in HOSPITAL_COLUMNS) + ", landed_file string, landed_at timestamp_ntz"
    t = dt.datetime(2021, 1, 3)
    values = ["12", "12.25", "-0.05", "12.0", "<5", "NA", "", None, "1e3", "2445.55"]
    rows = [("", "Daily ICU occupancy", "2021-02-30", "", v, "s", "", "f", t) for v in values]
    out = cast_to_schema(spark.createDataFrame(rows, schema)).collect()
    assert [r.value for r in out] == [Decimal("12.0"), Decimal("12.3"), Decimal("-0.1"), Decimal("12.0"),
                                      None, None, None, None, None, Decimal("2445.6")]
    assert all(r.country is None and r.year_week is None and r.url is None and r.reported_date is None for r in out)
