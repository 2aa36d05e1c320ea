"""One scheduled run from the raw feeds to the figures of all dashboard pages.

Only rows of landing windows whose ingest succeeded take part. The processed
tables are made from them and loaded into the serving tables, and the reports
of the three pages work on what was loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake import session
from epilake.operators.serving import load_serving
from epilake.operators.windows import gate
from epilake.plans.cases import REPORT_CASE_MORTALITY_TREND_SQL, case_mortality_trend, cases_and_deaths
from epilake.plans.common import landed
from epilake.plans.hospital import REPORT_HOSPITAL_STRAIN_SQL, hospital_daily, hospital_strain
from epilake.plans.testing import REPORT_TESTING_SURVEILLANCE_SQL, testing_surveillance, testing_weekly
from epilake.plans.triggers import INGEST_TRIGGER


def page_figures(report: DataFrame, page: str, country: str | None, period: str, measures: list[str]) -> DataFrame:
    """One row per row and measure of a report, without missing values."""
    figures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    place = F.col(country) if country else F.lit(None).cast("string")
    return report.select(
        F.lit(page).alias("page"), place.alias("country"), F.col(period).cast("string").alias("period"), F.inline(figures)
    ).where("value is not null")


def refresh_dashboard(spark: SparkSession, feeds: dict[str, DataFrame], runs: DataFrame, calendar: DataFrame, lookup: DataFrame) -> DataFrame:
    """Load the released rows of the three feeds into the serving tables and return all pages' figures.

    ``feeds`` are the raw tables by name. Held windows are written with their
    row counts to the zone ``gates``, one folder a feed, and rejected rows
    as :func:`load_serving` keeps them.
    """
    released = {}
    for name, feed in feeds.items():
        rows, held = gate(feed, "landed_at", runs, INGEST_TRIGGER)
        held.write.mode("overwrite").parquet(session.zone_path(spark, "gates", f"dashboard_{name}"))
        released[name] = rows.drop("window_start")
    cases = load_serving(spark, cases_and_deaths(released["cases_deaths_raw"], lookup), "cases_and_deaths")
    hospital = load_serving(spark, hospital_daily(released["hospital_raw"], lookup), "hospital_admissions_daily")
    testing = load_serving(spark, testing_weekly(released["testing_raw"], calendar, lookup), "testing")
    pages = [
        page_figures(case_mortality_trend(cases), "executive_overview", None, "reported_date", ["total_cases", "total_deaths", "deaths_per_case"]),
        page_figures(hospital_strain(hospital), "infrastructure_strain", "country", "reported_date", ["hospital_occupancy", "icu_occupancy", "icu_share"]),
        page_figures(testing_surveillance(testing), "testing_surveillance", "country_code_2_digit", "year_week", ["positivity_pct", "tests_per_100k"]),
    ]
    return pages[0].unionByName(pages[1]).unionByName(pages[2])


def run_dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The figures of all dashboard pages from the feed rows that successful ingest windows landed."""
    return refresh_dashboard(
        spark, {name: landed(spark, folder, name) for name in ("cases_deaths_raw", "hospital_raw", "testing_raw")},
        landed(spark, folder, "trigger_runs"), landed(spark, folder, "calendar_lookup"), landed(spark, folder, "country_lookup"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the job above returns.


def _page(sql: str, page: str, country: str, period: str, measures: list[str]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{page}' AS page, {country} AS country, {period}::VARCHAR AS period, '{m}' AS measure, {m}::DOUBLE AS value FROM ({sql}) WHERE {m} IS NOT NULL"
        for m in measures
    )


_RELEASED = ", ".join(
    f"""{feed} AS (SELECT * FROM main.{feed} WHERE date_trunc('day', landed_at) IN (
  SELECT window_start FROM trigger_runs WHERE trigger_name = 'ingest_sources_daily' AND status = 'Succeeded'))"""
    for feed in ("cases_deaths_raw", "hospital_raw", "testing_raw")
)

DASHBOARD_REFRESH_SQL = f"WITH {_RELEASED}\n" + "\nUNION ALL ".join([
    _page(REPORT_CASE_MORTALITY_TREND_SQL, "executive_overview", "NULL", "reported_date", ["total_cases", "total_deaths", "deaths_per_case"]),
    _page(REPORT_HOSPITAL_STRAIN_SQL, "infrastructure_strain", "country", "reported_date", ["hospital_occupancy", "icu_occupancy", "icu_share"]),
    _page(REPORT_TESTING_SURVEILLANCE_SQL, "testing_surveillance", "country_code_2_digit", "year_week", ["positivity_pct", "tests_per_100k"]),
])
