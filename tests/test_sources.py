"""Delimited readers and writers, line files, fetched payloads and landing.

Every file and body here is made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import tempfile
from epilake.plans.testing import typed_testing
from epilake.schemas import COUNTRY_NARROW, TESTING_TYPED
from epilake.sources.delimited import read_delimited, write_delimited
from epilake.sources.fetch import MANIFEST_SCHEMA, land_bodies, land_sources, read_manifest
from epilake.sources.text_files import read_lines


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_typed_csv_binds_by_position(spark):
    folder = scratch()
    with open(os.path.join(folder, "t.csv"), "w") as f:
        f.write("c1,c2,c3,c4,c5,c6,c7,c8,c9\n")
        f.write('Norvania,NV,2020-W10,12.0,100,48213907,NaN,,"lab, weekly"\n')
        f.write("Quela,QQ,2020-W11,5,1 204,7,2.5,10.0,lab\n")
    rows = read_delimited(spark, folder, TESTING_TYPED).orderBy("country").collect()
    assert rows[0].new_cases is None and rows[0].tests_done == 100 and rows[0].testing_rate != rows[0].testing_rate
    assert rows[0].positivity_rate is None and rows[0].testing_data_source == "lab, weekly"
    assert rows[1].tests_done is None and rows[1].new_cases == 5


def test_typed_table_matches_typed_csv_rules(spark):
    raw = spark.createDataFrame(
        [("Quela", "QQ", "2020-W11", "+5", "-3", "", "1e5", "NaN", "")],
        ", ".join(f"c{i} string" for i in range(9)),
    )
    row = typed_testing(raw).first()
    assert (row.new_cases, row.tests_done, row.population, row.testing_rate) == (5, -3, None, None)
    assert row.positivity_rate != row.positivity_rate and row.testing_data_source is None


def test_narrow_schema_reads_leading_columns(spark):
    folder = scratch()
    with open(os.path.join(folder, "c.csv"), "w") as f:
        f.write("country,country_code_2_digit,country_code_3_digit,continent,population\n")
        f.write('"Ærøvik, North",AE,AER,Europe,100\nQuela,QQ,,Africa,n/a\n')
    rows = read_delimited(spark, folder, COUNTRY_NARROW).orderBy("country_code_2_digit").collect()
    assert [tuple(r) for r in rows] == [("Ærøvik, North", "AE", "AER"), ("Quela", "QQ", None)]


def test_csv_round_trip_keeps_whitespace(spark):
    folder = scratch()
    df = spark.createDataFrame([("Norvania ", " x", 'quote "inside"')], "a string, b string, c string")
    write_delimited(df, folder + "/out")
    back = read_delimited(spark, folder + "/out").first()
    assert tuple(back) == ("Norvania ", " x", 'quote "inside"')


# Made-up CSV response bodies exercising quoting, escapes and line breaks.
BODY = (
    'country,"note, text",value\n'
    'Beria,"partial, said \\"temporary\\"",1\n'
    '\n'
    'Mois,"two\nlines",\n'
    'Calora,,3,extra\n'
    'Lua\n'
    'Vena,"",5\n'
)


def _fetches(spark, bodies):
    rows = [(i, f"https://example.invalid/{i}", 200, "text/csv", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "fetch_id bigint, url string, status_code int, content_type string, body string")


def test_land_bodies_goes_on_after_a_file_that_cannot_be_written(spark):
    folder = scratch()
    body = "a,b\n1,\"x, y\"\nÆ,2\n"
    with open(folder + "/taken", "w") as f:
        f.write("a file where a sink needs a folder")
    bodies = spark.createDataFrame(
        [("u1", "cases/cases.csv", body), ("u2", "taken/x.csv", body)],
        "source_url string, sink_file_name string, body string",
    )
    for _ in range(2):
        written = {r.source_url: r.written_bytes for r in land_bodies(bodies, folder).collect()}
        assert written == {"u1": len(body.encode("utf-8")), "u2": None}
    assert open(folder + "/cases/cases.csv", "rb").read() == body.encode("utf-8")
    assert os.listdir(folder + "/cases") == ["cases.csv"]


def test_land_sources_from_file_urls(spark):
    folder = scratch()
    bodies = {
        "plain.csv": b"a,b\r\n1,2\n",
        "latin.csv": "Ærøvik,1\n".encode("latin-1"),
        "page.csv": b" \n" * 2_000_000 + b"<!DOCTYPE html><html></html>",
        "blank.csv": b"\n" * 3_000_000 + b"a,b\n",
        "empty.csv": b"",
    }
    for name, body in bodies.items():
        with open(f"{folder}/{name}", "wb") as f:
            f.write(body)
    names = [*bodies, "absent.csv"]
    rows = [(f"file://{folder}/", n, f"in/{n}") for n in names] + [(f"file://{folder}/", "plain.csv", "../out.csv")]
    manifest = spark.createDataFrame(rows + rows[:1], MANIFEST_SCHEMA)
    found = {r.sink_file_name: (r.status, r.bytes) for r in land_sources(manifest, folder + "/raw").collect()}
    assert found == {
        "in/plain.csv": ("landed", 9), "in/latin.csv": ("landed", 9), "in/page.csv": ("html", None),
        "in/blank.csv": ("landed", 3_000_004), "in/empty.csv": ("landed", 0), "in/absent.csv": ("missing", None),
        "../out.csv": ("invalid_sink", None),
    }
    digests = {r.sink_file_name: r.sha256 for r in land_sources(manifest, folder + "/raw").collect()}
    assert digests == {
        f"in/{n}": hashlib.sha256(bodies[n]).hexdigest() if n in bodies and n != "page.csv" else None for n in names
    } | {"../out.csv": None}
    landed = {n: open(f"{folder}/raw/in/{n}", "rb").read() for n in os.listdir(folder + "/raw/in") if n[0] != "."}
    assert landed == {n: b for n, b in bodies.items() if n != "page.csv"}


def test_lines_are_numbered_across_files_and_blocks(spark):
    folder = scratch()
    lines = [f"line {i}\r" if i % 7 == 0 else f"line {i}" for i in range(5000)]
    for i in range(0, 5000, 2500):
        with open(f"{folder}/part-{i:05d}", "w", newline="") as f:
            f.write("\n".join(lines[i : i + 2500]) + "\n")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "4096")
    try:
        read = read_lines(spark, folder)
        assert read.rdd.getNumPartitions() > 1
        assert [tuple(r) for r in read.orderBy("line_no").collect()] == list(enumerate(lines))
    finally:
        spark.conf.set(key, before)


def test_read_manifest(spark):
    folder = scratch()
    with open(folder + "/manifest.json", "w") as f:
        f.write('[{"sourceBaseURL": "https://example.invalid/", "sourceRelativeURL": "a.csv", '
                '"sinkFileName": "a/a.csv"},\n {"sourceBaseURL": "https://example.invalid/", '
                '"sourceRelativeURL": "b.csv", "sinkFileName": "../b.csv"}]')
    rows = read_manifest(spark, folder + "/manifest.json").collect()
    assert [r.sinkFileName for r in rows] == ["a/a.csv", "../b.csv"]
