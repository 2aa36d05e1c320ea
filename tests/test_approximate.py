"""Approximate answers checked against exact brute-force versions within their stated error."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from epilake.plans import cases, testing


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_distinct_sources_within_error(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    raw = spark.read.parquet(f"{folder}/cases_deaths_raw.parquet")
    got = {(r.country_code, r.month): (r.sources, r.rows) for r in cases.distinct_sources(raw).collect()}
    typed = cases.typed_cases(raw).where(F.col("reported_date").isNotNull())
    exact = typed.groupBy("country_code", F.trunc("reported_date", "month").alias("month")).agg(
        F.countDistinct("source").alias("sources"), F.count(F.lit(1)).alias("rows")
    )
    want = {(r.country_code, r.month): (r.sources, r.rows) for r in exact.collect()}
    assert got.keys() == want.keys()
    close = 0
    for key, (sources, rows) in want.items():
        estimate, got_rows = got[key]
        assert got_rows == rows
        error = abs(estimate - sources) / sources
        assert error <= 0.10
        close += error <= 0.05
    assert close >= 0.95 * len(want)


@pytest.mark.parametrize("name", ["sf0.01", "odd", "sf0.1"])
def test_positivity_quantiles_rank_within_error(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    raw = spark.read.parquet(f"{folder}/testing_raw.parquet")
    got = {r.year_week: r for r in testing.positivity_quantiles(raw).collect()}
    values = defaultdict(list)
    for r in testing.typed_testing(raw).select("year_week", "positivity_rate").collect():
        v = r.positivity_rate
        if r.year_week and v is not None and not math.isnan(v) and len(r.year_week) == 8 and r.year_week[4:6] == "-W":
            values[r.year_week].append(v)
    assert set(got) == {k for k in values if k[:4].isdigit() and k[6:].isdigit()}
    for week, row in got.items():
        vals = sorted(values[week])
        n = len(vals)
        assert row.reports == n
        slack = max(1, math.ceil(0.01 * n))
        for q, estimate in ((0.5, row.p50), (0.9, row.p90)):
            target = q * n
            ranks = [i + 1 for i, v in enumerate(vals) if v == estimate]
            assert ranks and min(abs(rank - target) for rank in ranks) <= slack + 1
