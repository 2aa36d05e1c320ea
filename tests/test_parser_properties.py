"""The cell parsers against plain-Python versions of the same rules, on generated odd strings."""

from __future__ import annotations

import datetime as dt
import math
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from epilake.functions.parsing import parse_double, parse_iso_day, parse_long, parse_percentage

CELL = st.text(alphabet="0123456789+-. aNbpP:e/", max_size=12) | st.sampled_from(
    ["9223372036854775807", "9223372036854775808", "-9223372036854775808", "NaN", "100.0", "99.995", "2020-02-29",
     "2021-02-29", "2020-13-01", "15.675", ""]
)


def expected_long(s: str):
    if re.fullmatch(r"[+-]?[0-9]+", s):
        v = int(s)
        return v if -2**63 <= v < 2**63 else None
    return None


def expected_double(s: str):
    if s == "NaN":
        return "nan"
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s):
        return float(s)
    return None


def expected_day(s: str):
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        try:
            return dt.date(int(s[:4]), int(s[5:7]), int(s[8:]))
        except ValueError:
            return None
    return None


def expected_percentage(s: str):
    rest = re.sub("[a-z]", "", s).strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", rest):
        return None
    try:
        value = Decimal(rest).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < 100 else None


@settings(max_examples=15, deadline=None)
@given(st.lists(CELL, min_size=1, max_size=40))
def test_parsers_follow_their_rules(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "s string")
    rows = df.select(
        "s", parse_long("s").alias("l"), parse_double("s").alias("d"), parse_iso_day("s").alias("day"),
        parse_percentage("s").alias("p"),
    ).collect()
    for r in rows:
        assert r.l == expected_long(r.s), r
        want = expected_double(r.s)
        assert (r.d is None and want is None) or (want == "nan" and math.isnan(r.d)) or r.d == want, r
        assert r.day == expected_day(r.s), r
        assert r.p == expected_percentage(r.s), r


def expected_safe_sink(s: str) -> bool:
    return s != "" and not s.startswith("/") and ".." not in s.split("/")
