"""Golden cases for the weekly testing, cases and deaths, hospital and population jobs.

All rows below are made up for the tests.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from decimal import Decimal
from epilake.plans.cases import cases_and_deaths
from epilake.plans.hospital import hospital_daily
from epilake.plans import testing as weekly_jobs
from epilake.schemas import COUNTRY_COLUMNS, HOSPITAL_COLUMNS, TESTING_COLUMNS

LOOKUP = [
    ("Norvania", "NV", "NVA", "Europe", "48213907"),
    ("Quela", "QQ", "QQW", "Africa", " 11107256"),
    ("Quela", "QQ", "QQW", "Africa", " 11107256"),
    ("Enany", "WO", None, "America", "n/a"),
]


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def lookup(spark):
    return spark.createDataFrame(LOOKUP, ", ".join(f"{c} string" for c in COUNTRY_COLUMNS))


def _testing(spark, rows):
    cols = TESTING_COLUMNS + ["landed_file", "landed_at"]
    schema = ", ".join(f"{c} string" for c in TESTING_COLUMNS) + ", landed_file string, landed_at timestamp_ntz"
    stamp = dt.datetime(2021, 1, 10, 8, 0)
    return spark.createDataFrame([r + ("f.csv", stamp) for r in rows], schema).select(*cols)


def test_cases_and_deaths_pivot(spark):
    schema = ("country string, country_code string, continent string, population string, indicator string, "
              "daily_count string, date string, rate_14_day string, source string, landed_file string, "
              "landed_at timestamp_ntz")
    t = dt.datetime(2021, 1, 3)
    rows = [
        ("Quela", "QQW", "Africa", "11107256", "confirmed cases", "5", "2021-01-01", "", "desk", "a", t),
        ("Quela", "QQW", "Africa", "11107256", "confirmed cases", "-2", "2021-01-01", "", "desk", "b", t),
        ("Quela", "QQW", "Africa", "11107256", "deaths", "1 204", "2021-01-01", "", "desk", "a", t),
        ("Quela", "qqw", "Africa", "11107256", "confirmed cases", "7", "2021-01-02", "", "desk", "a", t),
    ]
    out = {(r.country_code_3_digit, r.reported_date): r for r in
           cases_and_deaths(spark.createDataFrame(rows, schema), lookup(spark)).collect()}
    day1 = out[("QQW", dt.date(2021, 1, 1))]
    assert (day1.cases_count, day1.deaths_count, day1.country_code_2_digit) == (3, None, "QQ")
    assert out[(None, dt.date(2021, 1, 2))].cases_count == 7


def test_hospital_daily_rounding_and_unknown_country(spark):
    schema = ", ".join(f"{c} string" for c in HOSPITAL_COLUMNS) + ", landed_file string, landed_at timestamp_ntz"
    t = dt.datetime(2021, 1, 3)
    rows = [
        ("Norvania", "Daily hospital occupancy", "2021-01-01", "2020-W53", "12.5", "reg", "u", "a", t),
        ("Norvania", "Daily hospital occupancy", "2021-01-01", "2020-W53", "12", "reg", "u", "b", t),
        ("Norvania", "Daily ICU occupancy", "2021-01-01", "2020-W53", "<5", "reg", "u", "a", t),
        ("Norvania", "daily hospital occupancy", "2021-01-01", "2020-W53", "99", "reg", "u", "a", t),
        ("NORVANIA", "Daily ICU occupancy", "2021-01-01", "2020-W53", "3", "reg", "u", "a", t),
    ]
    out = {r.country: r for r in hospital_daily(spark.createDataFrame(rows, schema), lookup(spark)).collect()}
    assert out["Norvania"].hospital_occupancy_count == 25
    assert out["Norvania"].icu_occupancy_count is None
    assert out["Norvania"].population == 48213907
    assert out["NORVANIA"].country_code_2_digit is None and out["NORVANIA"].icu_occupancy_count == 3


def test_feed_scan_prunes_columns(spark, sf001):
    from epilake.plans.cases import daily_totals

    raw = spark.read.parquet(f"{sf001}/cases_deaths_raw.parquet")
    plan = formatted_plan(daily_totals(raw))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "landed_file" not in read_schema and "rate_14_day" not in read_schema


def test_iso_basis_gives_seven_day_weeks(spark, sf001):
    weekly = weekly_jobs.run_testing_weekly_iso(spark, sf001)
    spans = {r.span for r in weekly.selectExpr("datediff(week_end_date, week_start_date) AS span").distinct().collect()}
    # Weeks cut by the calendar's first or last day are shorter; none is longer than seven days.
    assert max(spans) == 6
    first = weekly.where("year_week = '2020-W01'").select("week_start_date").distinct().collect()
    assert [r.week_start_date for r in first] in ([], [dt.date(2019, 12, 30)])
