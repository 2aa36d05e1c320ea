"""Serving loads, trigger windows and streaming jobs with restarts.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import normalised
from epilake.operators.windows import align, gate, rerun_backlog, window_start
from epilake.plans.cases import daily_totals
from epilake.plans.triggers import landing_slices
from epilake.schemas import CASES_DEATHS_COLUMNS
from epilake.streaming.feeds import (
    landed_stream,
    stream_daily_totals,
    stream_landing_slices,
    stream_testing_dedup,
    stream_upsert_latest,
)

CASES_SCHEMA = ", ".join(f"{c} string" for c in CASES_DEATHS_COLUMNS) + ", landed_file string, landed_at timestamp_ntz"


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_window_offset_and_gate(spark):
    ts = spark.createDataFrame([(dt.datetime(2024, 1, 2, 0, 10),)], "t timestamp_ntz")
    start = ts.select(F.window("t", "1 day", startTime="18 minutes 3 seconds").start.alias("s")).first().s
    assert start == dt.datetime(2024, 1, 1, 0, 18, 3)
    assert ts.select(window_start(F.col("t")).alias("s")).first().s == dt.datetime(2024, 1, 2)

    runs = spark.createDataFrame([
        ("r1", "ingest_sources_daily", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), "Succeeded",
         dt.datetime(2024, 1, 2, 0, 1), None, None),
        ("r2", "ingest_sources_daily", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), "Failed",
         dt.datetime(2024, 1, 2, 3, 0), None, "late failure"),
        ("r3", "ingest_sources_daily", dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3), "Failed",
         dt.datetime(2024, 1, 3, 0, 1), None, "boom"),
        ("r4", "process_cases_deaths_daily", dt.datetime(2024, 1, 1, 0, 18, 3), dt.datetime(2024, 1, 2, 0, 18, 3),
         "Cancelled", dt.datetime(2024, 1, 2, 0, 20), None, None),
    ], "run_id string, trigger_name string, window_start timestamp_ntz, window_end timestamp_ntz, status string, "
       "run_started_at timestamp_ntz, run_ended_at timestamp_ntz, message string")
    feed = spark.createDataFrame([
        ("X", "XXX", "", "", "deaths", "1", "2024-01-01", "", "s", "f1", dt.datetime(2024, 1, 1, 5)),
        ("X", "XXX", "", "", "deaths", "1", "2024-01-01", "", "s", "f1", dt.datetime(2024, 1, 1, 5)),
        ("X", "XXX", "", "", "deaths", "2", "2024-01-02", "", "s", "f2", dt.datetime(2024, 1, 2, 5)),
    ], CASES_SCHEMA)
    released, held = gate(feed, "landed_at", runs, "ingest_sources_daily")
    assert released.count() == 2
    assert [tuple(r) for r in held.collect()] == [(dt.datetime(2024, 1, 2), 1)]
    pairs = align(runs, ["process_cases_deaths_daily"], "ingest_sources_daily", "18 MINUTES 3 SECONDS").first()
    assert pairs.parent_window_start == dt.datetime(2024, 1, 1) and pairs.parent_succeeded and not pairs.child_succeeded
    backlog = {r.trigger_name: r for r in rerun_backlog(runs).collect()}
    assert backlog["ingest_sources_daily"].last_message == "boom"
    assert backlog["process_cases_deaths_daily"].last_status == "Cancelled"


def _land(folder: str, name: str, rows: list[tuple], mtime: int) -> None:
    cols = CASES_DEATHS_COLUMNS + ["landed_file", "landed_at"]
    table = pa.table({c: [r[i] for r in rows] for i, c in enumerate(cols)})
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    os.utime(path, (mtime, mtime))


def _cases_row(code, day, count, landed, file, indicator="confirmed cases", country="Norvania"):
    return (country, code, "Europe", "100", indicator, count, day, "", "desk", file, landed)


def test_streams_restart_and_equal_batch(spark):
    home, landing = scratch(), scratch()
    schema = spark.createDataFrame([], CASES_SCHEMA).schema
    first = [
        _cases_row("NVA", "2024-01-01", "5", dt.datetime(2024, 1, 1, 6), "a"),
        _cases_row("NVA", "2024-01-01", "2", dt.datetime(2024, 1, 1, 7), "a", indicator="deaths"),
        _cases_row(None, "2024-01-01", "NA", dt.datetime(2024, 1, 1, 8), "a"),
    ]
    second = [
        _cases_row("NVA", "2024-01-01", "-1", dt.datetime(2024, 1, 3, 6), "b"),
        _cases_row("NVA", "2024-01-02", "4", dt.datetime(2024, 1, 3, 7), "b"),
        _cases_row("NVA", "2024-01-99", "7", dt.datetime(2023, 12, 30, 7), "b"),  # no such day, and landed out of order
    ]

    def run():
        feed = landed_stream(spark, landing, schema, max_files_per_trigger=1)
        totals = stream_daily_totals(feed, home + "/totals")
        latest = stream_upsert_latest(landed_stream(spark, landing, schema), home + "/latest")
        slices = stream_landing_slices(landed_stream(spark, landing, schema), home + "/slices")
        return totals, latest, slices

    assert [df.count() for df in run()] == [0, 0, 0]  # nothing has landed yet
    _land(landing, "part-1.parquet", first, 1_700_000_000)
    run()
    _land(landing, "part-2.parquet", second, 1_700_000_100)
    totals, latest, slices = run()
    totals_again, _, slices_again = run()

    batch = spark.read.schema(schema).parquet(landing)
    expected = normalised(daily_totals(batch).collect())
    assert normalised(totals.select("country_code", "reported_date", "cases", "deaths", "rows").collect()) == expected
    assert normalised(totals_again.collect()) == normalised(totals.collect())
    values = {(r.country_code, r.reported_date, r.indicator): r.daily_count for r in latest.collect()}
    assert values[("NVA", dt.date(2024, 1, 1), "confirmed cases")] == -1
    want_slices = normalised(landing_slices(batch).collect())
    assert normalised(slices.collect()) == want_slices
    assert normalised(slices_again.collect()) == want_slices


def test_upsert_ignores_arrival_order(spark):
    home, landing = scratch(), scratch()
    schema = spark.createDataFrame([], CASES_SCHEMA).schema
    newer = [_cases_row("NVA", "2024-01-01", "9", dt.datetime(2024, 2, 1), "late")]
    older = [_cases_row("NVA", "2024-01-01", "3", dt.datetime(2024, 1, 2), "early")]
    _land(landing, "part-newer.parquet", newer, 1_700_000_000)
    stream_upsert_latest(landed_stream(spark, landing, schema), home)
    _land(landing, "part-older.parquet", older, 1_700_000_100)
    table = stream_upsert_latest(landed_stream(spark, landing, schema), home)
    assert [r.daily_count for r in table.collect()] == [9]


def test_testing_dedup_keeps_first_landing(spark):
    home, landing = scratch(), scratch()
    cols = ["country", "country_code", "year_week", "new_cases", "tests_done", "population", "testing_rate",
            "positivity_rate", "testing_data_source", "landed_file", "landed_at"]
    cells = ("Norvania", "NV", "2021-W01", "1", "10", "5", "2.0", "10.0", "lab")
    for i, (stamp, mtime) in enumerate([(dt.datetime(2021, 1, 9), 1_700_000_000), (dt.datetime(2021, 1, 8), 1_700_000_100)]):
        table = pa.table({c: [v] for c, v in zip(cols, cells + (f"f{i}", stamp))})
        pq.write_table(table, f"{landing}/part-{i}.parquet")
        os.utime(f"{landing}/part-{i}.parquet", (mtime, mtime))
    schema = spark.read.parquet(landing).schema
    rows = stream_testing_dedup(landed_stream(spark, landing, schema, max_files_per_trigger=1), home).collect()
    assert len(rows) == 1 and rows[0].first_landed_at == dt.datetime(2021, 1, 8) and rows[0].tests_done == 10


def test_testing_files_stream_from_csv_landings(spark):
    from epilake.schemas import TESTING_COLUMNS
    from epilake.streaming.feeds import landed_csv_stream, stream_testing_files

    home, landing = scratch(), scratch()
    header = "country,country_code,year_week,new_cases,tests_done,population,testing_rate,positivity_rate,source\n"
    files = {
        "2021-01-11/part-0.csv": 'Norvania,NV,2021-W01,5,100,9,2.5,5.0,"lab, weekly"\nNorvania,NV,2021-W01,5,100,9,2.5,5.0,"lab, weekly"\n',
        "2021-01-18/part-0.csv": "Quela,QQ,2021-W02,12.0,NA,,NaN,,site\n",
    }
    for i, (name, body) in enumerate(files.items()):
        os.makedirs(os.path.dirname(f"{landing}/{name}"), exist_ok=True)
        with open(f"{landing}/{name}", "w") as f:
            f.write(header + body)
        os.utime(f"{landing}/{name}", (1_700_000_000 + i, 1_700_000_000 + i))
        table = stream_testing_files(spark, landed_csv_stream(spark, landing, TESTING_COLUMNS, 1), home)
    table = stream_testing_files(spark, landed_csv_stream(spark, landing, TESTING_COLUMNS, 1), home)
    rows = table.collect()
    assert len(rows) == 3
    assert sum(r.landed_file.endswith("2021-01-11/part-0.csv") for r in rows) == 2
    quela = [r for r in rows if r.country == "Quela"][0]
    assert quela.new_cases is None and quela.tests_done is None and quela.testing_rate != quela.testing_rate
    assert [r.testing_data_source for r in rows if r.country == "Norvania"] == ["lab, weekly", "lab, weekly"]
