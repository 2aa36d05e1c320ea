"""Reports over a handful of made-up rows, with every figure worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from conftest import assert_same_rows
from epilake.plans import cases, hospital
from epilake.schemas import CASES_DEATHS_COLUMNS

JAN, D1, D3, D8 = (dt.date(2021, 1, d) for d in (1, 1, 3, 8))
CASE, DEATH = "confirmed cases", "deaths"
LOOKUP = "country string, country_code_2_digit string, country_code_3_digit string, continent string, population string"


def report(code, indicator, count, date, landed, rate=""):
    return ("X", code, "", "1000", indicator, count, date, rate, "desk", "f", dt.datetime(*landed))


@pytest.fixture(scope="module")
def feed(spark):
    rows = [
        report("NVA", CASE, "10", "2021-01-01", (2021, 1, 1)),
        report("NVA", CASE, "10", "2021-01-01", (2021, 1, 1)),  # repeated rows count
        report("NVA", DEATH, "2", "2021-01-01", (2021, 1, 1)),
        report("NVA", CASE, "-5", "2021-01-08", (2021, 1, 20), "1499.5"),
        report("NVA", CASE, "7", "2021-02-30", (2021, 3, 1)),  # no such day
        report(None, CASE, "4", "2021-01-01", (2021, 1, 5)),
        report("QQW", CASE, "NA", "2021-01-03", (2021, 3, 10)),
    ]
    schema = ", ".join(f"{c} string" for c in CASES_DEATHS_COLUMNS) + ", landed_file string, landed_at timestamp_ntz"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.createDataFrame([
        ("Norvania", "NV", "NVA", "Europe", "2000"), ("Norvania", "NV", "NVA", "Europe", "2000"),
        ("Quela", "QQ", "QQW", "Asia", "500"), ("Quela, Republic", "QQ", "QQW", "Africa", " 500 "),
    ], LOOKUP)


def test_daily_totals_keep_rows_without_a_day(feed):
    assert_same_rows(cases.daily_totals(feed), [
        ("NVA", D1, 20, 2, 3), ("NVA", D8, -5, None, 1), ("NVA", None, 7, None, 1),
        (None, D1, 4, None, 1), ("QQW", D3, None, None, 1),
    ])


def test_rolling_average_and_running_totals(feed):
    assert_same_rows(cases.rolling_7_day_average(feed), [
        ("NVA", D1, 20 / 7, 2 / 7), ("NVA", D8, -5 / 7, 0.0), (None, D1, 4 / 7, 0.0), ("QQW", D3, 0.0, 0.0),
    ])
    assert_same_rows(cases.cumulative_totals(feed), [
        ("NVA", D1, 20, 2), ("NVA", D8, 15, 2), (None, D1, 4, 0), ("QQW", D3, 0, 0),
    ])


def test_monthly_figures_and_lateness(feed):
    assert_same_rows(cases.monthly_by_country(feed), [
        ("NVA", JAN, CASE, 15, -5, 10, 3), ("NVA", JAN, DEATH, 2, 2, 2, 1),
        (None, JAN, CASE, 4, 4, 4, 1), ("QQW", JAN, CASE, None, None, None, 0),
    ])
    assert_same_rows(cases.late_arrivals(feed), [
        (JAN, "0-2", 3, 0), (JAN, "3-13", 2, 12), (dt.date(2021, 3, 1), "60+", 1, 66),
    ])


def test_14_day_rate(feed):
    assert_same_rows(cases.rate_14_day_check(feed), [
        ("NVA", CASE, D1, 2000.0, None), ("NVA", CASE, D8, 1500.0, 1499.5), ("NVA", DEATH, D1, 200.0, None),
        (None, CASE, D1, 400.0, None),
    ])


def test_continent_rollup_counts_rows_once(feed, lookup):
    assert_same_rows(cases.continent_rollup(feed, lookup), [
        (2021, "Europe", "NVA", "country", 15, 2), (2021, "Africa", "QQW", "country", None, None),
        (2021, None, None, "country", 4, None), (2021, "Europe", None, "continent", 15, 2),
        (2021, "Africa", None, "continent", None, None), (2021, None, None, "continent", 4, None),
        (2021, None, None, "all", 19, 2),
    ])


def test_cases_per_100k_and_deaths_beside_ages(spark, feed, lookup):
    assert_same_rows(cases.top_cases_per_100k(feed, lookup), [(JAN, 1, "NVA", 15, 1000, 1500.0)])
    ages = spark.createDataFrame(
        [("NV", Decimal("15.00"), Decimal("5.00"))] * 2,
        "country_code_2_digit string, age_group_65_79 decimal(14,2), age_group_80_max decimal(14,2)",
    )
    assert_same_rows(cases.deaths_vs_elderly(feed, ages, lookup), [
        ("NVA", 2021, 2, 100.0, Decimal("20.00")), ("QQW", 2021, None, None, None),
    ])


def test_a_repeated_country_name_never_repeats_hospital_days(spark):
    names = spark.createDataFrame([
        ("Norvania", None, "AAA", "Europe", "1"), ("Norvania", "NX", "NXA", "Europe", "4"),
        ("Norvania", "NX", "NXA", "Asia", "30"),  # '30' stands before '4' as text
    ], LOOKUP)
    label = "Daily hospital occupancy"
    raw = spark.createDataFrame(
        [("Norvania", label, "2021-01-01", "1.5", "desk"), ("Norvania", label, "2021-01-01", "1.0", "desk"),
         ("norvania", label, "2021-01-01", "1", "desk")],
        "country string, indicator string, date string, value string, source string",
    )
    assert_same_rows(hospital.hospital_daily(raw, names), [
        ("Norvania", "NX", "NXA", 30, D1, 3, None, "desk"), ("norvania", None, None, None, D1, 1, None, "desk"),
    ])
