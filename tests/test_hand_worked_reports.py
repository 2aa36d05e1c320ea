"""Hospital, testing, population and quality reports over a few made-up rows, every figure worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from conftest import assert_same_rows
from epilake.plans import cases, hospital, quality, testing
from epilake.schemas import CASES_DEATHS_COLUMNS, HOSPITAL_COLUMNS, TESTING_COLUMNS

day = lambda text: dt.date.fromisoformat(text)
LANDING = ", landed_file string, landed_at timestamp_ntz"
LOOKUP = "country string, country_code_2_digit string, country_code_3_digit string, continent string, population string"


def table(spark, columns, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns) + LANDING)


@pytest.fixture(scope="module")
def daily(spark):
    """Hospital days: two sources a day, a tie, and a day without a date."""
    rows = [
        ("Norvania", day("2021-01-01"), 5, 1, "a"), ("Norvania", day("2021-01-01"), 3, None, "b"), ("Norvania", day("2021-01-03"), 8, 4, "a"),
        ("Norvania", day("2021-01-04"), 2, 4, "a"), ("Norvania", None, 99, 99, "a"), ("Quela", day("2021-01-03"), None, 0, "a"), ("Enany", day("2021-01-03"), None, None, "a"),
    ]
    return spark.createDataFrame(rows, "country string, reported_date date, hospital_occupancy_count bigint, icu_occupancy_count bigint, source string")


def test_hospital_peaks_weeks_and_strain(daily):
    assert_same_rows(hospital.occupancy_peaks(daily), [
        ("Norvania", 8, day("2021-01-01"), 4, day("2021-01-03")), ("Quela", None, None, 0, day("2021-01-03")),
    ])
    assert_same_rows(hospital.weekly_occupancy(daily), [
        ("Norvania", "2020-W53", 8.0, 2.5, 2), ("Norvania", "2021-W01", 2.0, 4.0, 1), ("Quela", "2020-W53", None, 0.0, 1), ("Enany", "2020-W53", None, None, 0),
    ])
    assert_same_rows(hospital.hospital_strain(daily), [
        ("Norvania", day("2021-01-01"), 8, 1, 0.125), ("Norvania", day("2021-01-03"), 8, 4, 0.5), ("Norvania", day("2021-01-04"), 2, 4, 2.0),
        ("Quela", day("2021-01-03"), None, 0, None), ("Enany", day("2021-01-03"), None, None, None),
    ])


@pytest.fixture(scope="module")
def weeks(spark):
    at = lambda d: dt.datetime(2021, 3, d)
    return table(spark, TESTING_COLUMNS, [
        ("Norvania", "NV", "2020-W52", "5", "100", "1000", "", "5.0", "lab", "f1", at(1)),
        ("Norvania", "NV", "2020-W52", "5", "100", "1000", "", "5.0", "lab", "f2", at(2)),
        ("Norvania", "NV", "2020-W52", "5", "120", "1000", "", "5.0", "lab", "f2", at(3)),
        ("Norvania", "NV", "2021-W02", "1", "0", "1000", "", "5.0", "lab", "f2", at(3)),
        ("Norvania", "NV", "2021-W54", "1", "10", "1000", "", "NaN", "lab", "f2", at(3)),
        ("Quela", "QQ", "2021-W02", "x", "10", "", "", "1", "site", "f2", at(3)),
    ])


def test_testing_gaps_revisions_and_positivity(weeks):
    assert_same_rows(testing.week_gaps(weeks), [("NV", "2020-W53", day("2020-12-28")), ("NV", "2021-W01", day("2021-01-04"))])
    assert_same_rows(testing.revision_conflicts(weeks), [("NV", "2020-W52", "lab", 2, 3, dt.datetime(2021, 3, 1), dt.datetime(2021, 3, 3))])
    assert_same_rows(testing.positivity_mismatches(weeks), [("NV", "2020-W52", "lab", 5, 120, 5.0, 100 * 5 / 120)])


def test_testing_surveillance_sums_each_week(spark):
    rows = [("NV", "2021-W01", day("2021-01-04"), 5, 100, 1000), ("NV", "2021-W01", day("2021-01-05"), 10, 50, 2000), ("QQ", "2021-W01", day("2021-01-04"), None, 0, None)]
    weekly = spark.createDataFrame(rows, "country_code_2_digit string, year_week string, week_start_date date, new_cases bigint, tests_done bigint, population bigint")
    assert_same_rows(testing.testing_surveillance(weekly), [
        ("NV", "2021-W01", day("2021-01-04"), 15, 150, 2000, 10.0, 7500.0), ("QQ", "2021-W01", day("2021-01-04"), None, 0, None, None, None),
    ])


def test_weekly_cases_and_effect_of_revisions(spark):
    row = lambda count, date, hour, indicator="confirmed cases", code="NVA": ("x", code, "", "", indicator, count, date, "", "desk", "f", dt.datetime(2021, 3, 1, hour))
    feed = table(spark, CASES_DEATHS_COLUMNS, [
        row("5", "2021-01-03", 1), row("7", "2021-01-03", 2), row("1", "2021-01-04", 1), row("2", "2021-01-03", 1, "deaths"), row("9", "2021-01-32", 1), row("4", "2021-01-04", 1, code="zz"),
    ])
    lookup = spark.createDataFrame([("Norvania", "NV", "NVA", "Europe", "1")], LOOKUP)
    assert_same_rows(cases.weekly_cases_deaths(feed, lookup), [
        ("NV", "NVA", "2020-W53", day("2020-12-28"), day("2021-01-03"), 12, 2, 1), ("NV", "NVA", "2021-W01", day("2021-01-04"), day("2021-01-10"), 1, None, 1),
        (None, None, "2021-W01", day("2021-01-04"), day("2021-01-10"), 4, None, 1),
    ])
    january = day("2021-01-01")
    assert_same_rows(cases.revision_effect(feed), [
        ("NVA", january, "confirmed cases", 3, 2, 13, 8, 5), ("NVA", january, "deaths", 1, 1, 2, 2, 0), ("zz", january, "confirmed cases", 1, 1, 4, 4, 0),
    ])


def test_quality_reports(spark, weeks):
    at = dt.datetime(2021, 3, 9)
    beds = table(spark, HOSPITAL_COLUMNS, [
        ("Norvania", "daily  ICU occupancy ", "2021-01-01", None, "<5", "reg", "", "h", at), ("Norvania", "Daily ICU occupancy", "2021-13-01", "", "5.5", "reg", None, "h", at),
        (None, None, None, None, None, None, None, "h", at),
    ])
    profile = quality.column_profile("hospital", beds, ["date", "year_week", "value", "url"])
    assert_same_rows(profile, [("hospital", "date", 3, 1, 0, 1), ("hospital", "year_week", 3, 2, 1, 0), ("hospital", "value", 3, 1, 0, 1), ("hospital", "url", 3, 2, 1, 0)])
    assert_same_rows(quality.indicator_variants("hospital", beds, ["Daily ICU occupancy"]), [
        ("hospital", "daily  ICU occupancy ", 1, "Daily ICU occupancy"), ("hospital", None, 1, None),
    ])
    cases_feed = table(spark, CASES_DEATHS_COLUMNS, [])
    assert_same_rows(quality.landed_file_inventory(cases_feed, beds, weeks), [
        ("h", 3, at, at, day("2021-01-01"), day("2021-01-01")), ("f1", 1, dt.datetime(2021, 3, 1), dt.datetime(2021, 3, 1), day("2020-12-21"), day("2020-12-21")),
        ("f2", 5, dt.datetime(2021, 3, 2), dt.datetime(2021, 3, 3), day("2020-12-21"), day("2021-01-11")),
    ])
    lookup = spark.createDataFrame([
        ("Norvania", "NV", "NVA", "Europe", "1"), ("Norvania", "NV", "NVAA", "Europe", "n/a"), ("Enany", "X", None, None, " 7 "),
    ], LOOKUP)
    assert_same_rows(quality.unmatched_keys("testing", weeks, "country_code", lookup, "country_code_2_digit"), [("testing", "QQ", 1)])
    assert_same_rows(quality.lookup_conformance(lookup), [
        ("Norvania", "NV", "NVA", ["code2_repeated"]), ("Norvania", "NV", "NVAA", ["code3_not_3_chars", "code2_repeated", "population_not_integer"]),
        ("Enany", "X", None, ["code2_not_2_chars", "code3_not_3_chars"]),
    ])
