"""Hand-worked results of the jobs that bring tables and landings together. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest

from conftest import normalised
from epilake.plans.cases import cases_and_deaths, lookup_country_code3
from epilake.plans.hospital import lookup_country_name, weekly_admissions
from epilake.plans.surveillance import country_weeks, lead_time
from epilake.schemas import CASES_DEATHS_COLUMNS, COUNTRY_COLUMNS, HOSPITAL_COLUMNS

DAY = dt.date(2024, 1, 1)


def text_table(spark, columns, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns) + ", landed_file string, landed_at timestamp_ntz")


def cases_row(count, day="2024-01-01", hour=0, code="NVA", indicator="confirmed cases", file="f"):
    return ("Norvania", code, "Europe", "100", indicator, count, day, "", "desk", file, dt.datetime(2024, 2, 1, hour))


@pytest.fixture(scope="module")
def lookup(spark):
    """Two rows with one code and two with one name, which differ in other columns."""
    rows = [
        ("Norvania", "NW", "NVA", "Europe", "100"), ("Norvania", "NV", "NVA", "Asia", "200"), ("Norvania", "NV", "NVA", "Asia", "200"),
        ("Quela", "QQ", "QQW", "Africa", " 50"), ("Nocode", "NC", None, None, None),
    ]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COUNTRY_COLUMNS))


def test_repeated_lookup_keys_never_repeat_rows(spark, lookup):
    feed = text_table(spark, CASES_DEATHS_COLUMNS, [cases_row("5"), cases_row("5"), cases_row("1", code="nva"), cases_row("2", code=None)])
    coded = lookup_country_code3(feed, lookup).collect()
    assert sorted((r.country_code_2_digit or "", r.country_code_3_digit or "") for r in coded) == [("", ""), ("", ""), ("NV", "NVA"), ("NV", "NVA")]
    assert {(r.country_code_3_digit, r.cases_count) for r in cases_and_deaths(feed, lookup).collect()} == {("NVA", 10), (None, 3)}
    week = ("Norvania", "Weekly new hospital admissions per 100k", "2024-01-01", "2024-W01", "4", "reg", None, "f", None)
    hospital = text_table(spark, HOSPITAL_COLUMNS, [week, (*week[:4], "6", *week[5:])])
    named = lookup_country_name(hospital, lookup).collect()
    assert [(r.country_code_2_digit, r.country_code_3_digit, r.population) for r in named] == [("NV", "NVA", 200)] * 2
    assert [(r.country_code_2_digit, r.hospital_per_100k) for r in weekly_admissions(hospital, lookup).collect()] == [("NV", 5.0)]


def test_week_of_a_single_feed_appears(spark):
    keys = "country_code_2_digit string, "
    cases = spark.createDataFrame([("NV", "a", "2024-W01", 10, None), ("NV", "b", "2024-W01", 5, 1), (None, None, "2024-W01", 9, 9)],
                                  keys + "country_code_3_digit string, year_week string, cases bigint, deaths bigint")
    days = [("NV", DAY, 4, None), ("NV", DAY, 2, None), ("NV", DAY + dt.timedelta(1), 2, None), ("NV", DAY + dt.timedelta(2), None, None),
            ("QQ", dt.date(2023, 1, 1), 8, 3), (None, DAY, 1, 1), ("QQ", None, 1, 1)]
    hospital = spark.createDataFrame(days, keys + "reported_date date, hospital_occupancy_count bigint, icu_occupancy_count bigint")
    tests = spark.createDataFrame([("NV", "2024-W01", 3, 60, 5.0), ("NV", "2024-W1", 1, 0, None)],
                                  keys + "year_week string, new_cases bigint, tests_done bigint, positivity_pct double")
    assert normalised(country_weeks(cases, hospital, tests).collect()) == normalised([
        ("NV", "2024-W01", 15, 1, 4.0, None, 3, 60, 5.0, 25.0),
        ("NV", "2024-W1", None, None, None, None, 1, 0, None, None),
        ("QQ", "2022-W52", None, None, 8.0, 3.0, None, None, None, None),
    ])


def test_lead_time_finds_the_lag(spark):
    wave = [10 + round(100 * math.sin(i / 5) ** 2) for i in range(80)]
    day = lambda i: DAY + dt.timedelta(i)
    cases = [("NVA", day(i), n) for i, n in enumerate(wave)] + [("QQW", day(i), 3) for i in range(3)]
    beds = [("NVA", day(i + 9), 2 * n + 1) for i, n in enumerate(wave)] + [("QQW", day(i), i) for i in range(3)]
    tables = [
        spark.createDataFrame(rows, f"country_code_3_digit string, reported_date date, {value} bigint")
        for rows, value in ((cases, "cases"), (beds, "hospital"))
    ]
    found = {(r.country_code_3_digit, r.lag_days): r for r in lead_time(*tables).collect()}
    best = max((r for r in found.values() if r.country_code_3_digit == "NVA"), key=lambda r: r.correlation)
    assert best.lag_days == 9 and best.pairs == 80 and best.correlation == pytest.approx(1) and best.correlation <= 1
    assert found["NVA", 0].pairs == 71
    assert [found["QQW", lag].pairs for lag in range(3)] == [3, 2, 1] and found["QQW", 0].correlation is None
    more = lead_time(tables[0].selectExpr("country_code_3_digit", "reported_date", "cases * 1000 as cases"), tables[1])
    for r in more.collect():
        assert r.correlation == (found[r.country_code_3_digit, r.lag_days].correlation and pytest.approx(found[r.country_code_3_digit, r.lag_days].correlation))
