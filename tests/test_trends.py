"""Waves, nowcast, forecast and overlap on hand-worked series. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from conftest import normalised
from epilake.plans.trends import epidemic_waves, occupancy_forecast, recent_days_nowcast
from epilake.schemas import CASES_DEATHS_COLUMNS

DAY = dt.date(2024, 1, 1)
day = lambda i: DAY + dt.timedelta(i)


def feed(spark, rows):
    """Rows of (code, day, count, days until it landed, indicator, source)."""
    full = [
        ("x", code, "", "", indicator, str(n), str(day(i)), "", source, "f", dt.datetime.combine(day(i + late), dt.time(5)))
        for code, i, n, late, indicator, source in rows
    ]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in CASES_DEATHS_COLUMNS) + ", landed_file string, landed_at timestamp_ntz")


def test_waves_are_runs_above_the_mean(spark):
    columns = "country_code_3_digit string, reported_date date, cases bigint, deaths bigint"
    rows = [("NVA", day(0), 7, None), ("NVA", day(1), 14, 2), ("NVA", day(20), None, 5), ("NVA", day(30), 70, None), ("NVA", day(31), None, 1),
            ("NVA", day(39), 1, None), ("QQW", day(3), 5, 1), ("ZZZ", day(3), None, 1)]
    # NVA: 92 cases in 40 days, so 2.3 a day; the levels are 1, then 3 for six days, 2 for one day, and 10 from day 30 to 36.
    # QQW has a single day, whose level is a seventh of its mean.
    want = [("NVA", 1, day(1), day(6), day(1), 3.0, 14, 2), ("NVA", 2, day(30), day(36), day(30), 10.0, 70, 1)]
    table = spark.createDataFrame(rows, columns)
    assert normalised(epidemic_waves(table).collect()) == normalised(want)
    more = epidemic_waves(table.selectExpr("country_code_3_digit", "reported_date", "cases * 1000 as cases", "deaths"))
    assert [tuple(r)[:5] for r in more.orderBy("wave").collect()] == [w[:5] for w in want]
    assert epidemic_waves(table.limit(0)).count() == 0


def test_nowcast_grows_by_what_old_days_gained(spark):
    cases, deaths = "confirmed cases", "deaths"
    old = [("NVA", i, 10, 1, cases, "s") for i in range(5)] + [("NVA", i, 30, 3, cases, "s") for i in range(5)]
    new = [("NVA", 48, 20, 1, cases, "s"), ("NVA", 49, 6, 1, cases, "s"), ("NVA", 47, 40, 3, cases, "s"), ("NVA", 49, 9, 0, deaths, "s")]
    odd = [("NVA", 50, 99, -3, cases, "s"), ("NVA", 50, 1, 0, cases, "s"), ("NVA", 49, 1000, 3, cases, "s")]
    found = recent_days_nowcast(feed(spark, old + new + odd)).collect()
    want = [
        (cases, day(50), 0, 100, 0.0, None), (cases, day(49), 1, 6, 0.25, 24.0), (cases, day(48), 2, 20, 0.25, 80.0),
        (cases, day(47), 3, 40, 1.0, 40.0), (deaths, day(49), 1, 9, None, None),
    ]
    assert normalised(found) == normalised(want)
    assert recent_days_nowcast(feed(spark, old + new), as_of=day(48)).where("reported_date > '2024-02-18'").count() == 0


def test_forecast_learns_only_from_earlier_days(spark):
    rng = random.Random(4)
    rows = [("NVA", day(i), rng.randrange(1000)) for i in range(300) if i % 7] + [("QQW", day(i), i) for i in range(280, 299)]
    columns = "country_code_3_digit string, reported_date date, hospital bigint"
    found = {(r.country_code_3_digit, r.target_date): r for r in occupancy_forecast(spark.createDataFrame(rows, columns)).collect()}
    known = {(c, d): n for c, d, n in rows}
    assert {k for k in found} == {(c, d) for c, d in known if d > day(209) and (c == "NVA" or d >= day(294))}
    for (code, target), r in found.items():
        before = max(d for c, d in known if c == code and (target - d).days >= 14)
        assert (r.actual, r.latest) == (known[code, target], known[code, before])
    error = lambda name: sum(abs(r.actual - r[name]) for r in found.values())
    assert error("forecast") < 0.9 * error("latest")  # noise around a level
    changed = [(c, d, 10**6 if d == day(297) else n) for c, d, n in rows]
    again = {(r.country_code_3_digit, r.target_date): r.forecast for r in occupancy_forecast(spark.createDataFrame(changed, columns)).collect()}
    assert again == {k: r.forecast for k, r in found.items()}


def test_forecast_without_earlier_days_is_the_latest_value(spark):
    table = spark.createDataFrame([("NVA", day(i), i * i) for i in range(40)], "country_code_3_digit string, reported_date date, hospital bigint")
    found = occupancy_forecast(table).collect()
    assert len(found) == 26 and all(r.forecast == r.latest for r in found)
    assert occupancy_forecast(table.limit(0)).count() == 0
