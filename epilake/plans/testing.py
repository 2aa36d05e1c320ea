"""Weekly testing: the processed weekly table and the checks around it.

The weekly job types the testing feed by position, gives every row the first
and last calendar day of its week label and both country codes, and
collapses rows that are equal in every column. The calendar is summarised to
one row per label *before* the join (a week label can cover up to a year of
calendar days), so the fact never fans out and the only shuffle is the final
collapse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake import session
from epilake.functions.parsing import safe_ratio
from epilake.functions.weeks import ISO_WEEK_LABEL_PATTERN, iso_label_monday, iso_week_label
from epilake.operators.calendar import calendar_week_label, week_bounds
from epilake.operators.serving import load_serving, read_serving, rejected_rows, serving_source
from epilake.plans.common import landed, publish_csv
from epilake.schemas import COUNTRY_NARROW, TESTING_COLUMNS, TESTING_TYPED, TESTING_WEEKLY
from epilake.sources.delimited import leading_columns, type_by_position

MEASURES = ["new_cases", "tests_done", "population", "testing_rate", "positivity_rate"]


def typed_testing(raw: DataFrame, keep_landing: bool = False) -> DataFrame:
    """The testing feed bound by position to its nine typed columns."""
    keep = ["landed_file", "landed_at"] if keep_landing else []
    return type_by_position(raw, TESTING_TYPED, keep=keep)


def narrow_countries(lookup: DataFrame) -> DataFrame:
    """Only the first three columns of the country lookup, empty text as NULL."""
    return leading_columns(lookup, COUNTRY_NARROW.fieldNames())


def testing_weekly(raw: DataFrame, calendar: DataFrame, lookup: DataFrame, basis: str = "calendar") -> DataFrame:
    """Weekly testing rows with both country codes and their week's first and last day.

    Rows whose label or code has no match, or is NULL, drop; rows equal in
    all columns become one while rows differing in any measure stay apart.
    """
    typed = typed_testing(raw)
    weeks = week_bounds(calendar, basis).drop("days")
    countries = narrow_countries(lookup).where(F.col("country_code_2_digit").isNotNull())
    joined = (
        typed.join(weeks, "year_week", "inner")
        .join(countries.drop("country"), typed["country_code"] == countries["country_code_2_digit"], "inner")
    )
    return joined.select(*TESTING_WEEKLY).distinct()


def join_calendar_week(raw: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per testing row and calendar day of its week label (calendar-year label)."""
    days = calendar.select(calendar_week_label(calendar).alias("label"), F.col("date").alias("the_date"))
    text = raw.select(*TESTING_COLUMNS)
    return text.join(days, text["year_week"] == days["label"], "inner").select(*TESTING_COLUMNS, "the_date")


def collapse_duplicates(raw: DataFrame) -> DataFrame:
    """Each nine-cell combination occurring more than once, with its number of occurrences."""
    return (
        raw.groupBy(*TESTING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def revision_conflicts(raw: DataFrame) -> DataFrame:
    """Keys (code, week, source) reported with two or more distinct measure combinations.

    Versions are counted NULL-equal: the rows are first grouped by key and
    measures (a partial aggregate per task), then by key.
    """
    keys = ["country_code", "year_week", "testing_data_source"]
    per_version = raw.groupBy(*keys, *MEASURES).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return (
        per_version.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("rows").alias("rows"),
            F.min("first_landed_at").alias("first_landed_at"),
            F.max("last_landed_at").alias("last_landed_at"),
        )
        .where(F.col("versions") >= 2)
    )


def positivity_mismatches(raw: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Rows whose delivered positivity differs from 100 * cases / tests by more than ``tolerance``."""
    typed = typed_testing(raw)
    usable = typed.where(
        F.col("new_cases").isNotNull()
        & F.col("tests_done").isNotNull()
        & F.col("positivity_rate").isNotNull()
        & (F.col("tests_done") > 0)
        & ~F.isnan("positivity_rate")
    )
    recomputed = 100.0 * F.col("new_cases").cast("double") / F.col("tests_done").cast("double")
    return (
        usable.withColumn("recomputed", recomputed)
        .where(F.abs(F.col("recomputed") - F.col("positivity_rate")) > tolerance)
        .select("country_code", "year_week", "testing_data_source", "new_cases", "tests_done",
                "positivity_rate", "recomputed")
    )


def positivity_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of delivered positivity per well-formed week label.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks, so a week holding a third of all rows costs no more memory
    than any other.
    """
    typed = typed_testing(raw)
    values = typed.where(
        F.col("year_week").rlike(ISO_WEEK_LABEL_PATTERN)
        & F.col("positivity_rate").isNotNull()
        & ~F.isnan("positivity_rate")
    )
    q = F.percentile_approx("positivity_rate", [0.5, 0.9], accuracy)
    return (
        values.groupBy("year_week")
        .agg(q.alias("q"), F.count(F.lit(1)).alias("reports"))
        .select("year_week", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), "reports")
    )


def week_gaps(raw: DataFrame) -> DataFrame:
    """ISO weeks strictly between a code's first and last reported week that it never reported.

    Weeks are plain date arithmetic on the labels' Mondays; each code expands
    only its own span of weeks, so no pairing of codes with each other occurs.
    """
    mondays = (
        raw.where(F.col("country_code").isNotNull())
        .select("country_code", iso_label_monday(F.col("year_week")).alias("monday"))
        .where(F.col("monday").isNotNull())
    )
    present = mondays.distinct()
    spans = mondays.groupBy("country_code").agg(F.min("monday").alias("first"), F.max("monday").alias("last"))
    candidates = spans.where(F.datediff("last", "first") > 7).select(
        "country_code",
        F.explode(
            F.sequence(F.date_add("first", 7), F.date_sub("last", 7), F.expr("INTERVAL 7 DAYS"))
        ).alias("monday"),
    )
    missing = candidates.join(present, ["country_code", "monday"], "left_anti")
    return missing.select(
        "country_code", iso_week_label(F.col("monday")).alias("missing_week"), F.col("monday").alias("week_monday")
    )


def testing_surveillance(weekly: DataFrame) -> DataFrame:
    """Per code and week: summed cases and tests, positivity and tests per 100,000, recomputed."""
    g = weekly.groupBy("country_code_2_digit", "year_week").agg(
        F.min("week_start_date").alias("week_start_date"),
        F.sum("new_cases").alias("new_cases"),
        F.sum("tests_done").alias("tests_done"),
        F.max("population").alias("population"),
    )
    return g.select(
        "country_code_2_digit", "year_week", "week_start_date", "new_cases", "tests_done", "population",
        (100.0 * safe_ratio(F.col("new_cases"), F.col("tests_done"))).alias("positivity_pct"),
        (100000.0 * safe_ratio(F.col("tests_done"), F.col("population"))).alias("tests_per_100k"),
    )


# ---------------------------------------------------------------------------
# Jobs over the landed tables of one input folder.


def _weekly_from(spark: SparkSession, folder: str) -> DataFrame:
    return testing_weekly(
        landed(spark, folder, "testing_raw"),
        landed(spark, folder, "calendar_lookup"),
        landed(spark, folder, "country_lookup"),
    )


def run_csv_scan_typed(spark: SparkSession, folder: str) -> DataFrame:
    """The testing feed read against its fixed nine-column schema by position."""
    return typed_testing(landed(spark, folder, "testing_raw"))


def run_testing_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly testing job: compute, replace the processed testing folder, return the rows."""
    return publish_csv(_weekly_from(spark, folder), session.zone_path(spark, "processed", "testing"))


def run_testing_weekly_iso(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly testing rows with true ISO week bounds: labels matched to the ISO week-numbering year.

    The feed labels weeks the ISO way; matching them to the calendar's
    calendar-year labels gives '2019-W01' the whole of 2019 and cuts weeks at
    New Year. This variant gives every label its seven ISO days.
    """
    return testing_weekly(
        landed(spark, folder, "testing_raw"), landed(spark, folder, "calendar_lookup"),
        landed(spark, folder, "country_lookup"), basis="iso",
    )


def run_week_bounds(spark: SparkSession, folder: str, basis: str = "calendar") -> DataFrame:
    """First and last day of each week label of the calendar lookup."""
    return week_bounds(landed(spark, folder, "calendar_lookup"), basis)


def run_join_calendar_week(spark: SparkSession, folder: str) -> DataFrame:
    """Every testing row once per calendar day of its week label."""
    return join_calendar_week(landed(spark, folder, "testing_raw"), landed(spark, folder, "calendar_lookup"))


def run_collapse_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Testing submissions repeated exactly, with their number of occurrences."""
    return collapse_duplicates(landed(spark, folder, "testing_raw"))


def run_testing_revision_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Testing keys reported with conflicting measures."""
    return revision_conflicts(landed(spark, folder, "testing_raw"))


def run_positivity_rate_check(spark: SparkSession, folder: str) -> DataFrame:
    """Testing rows whose delivered positivity disagrees with cases over tests."""
    return positivity_mismatches(landed(spark, folder, "testing_raw"))


def run_approx_positivity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of delivered positivity per week label."""
    return positivity_quantiles(landed(spark, folder, "testing_raw"))


def run_testing_week_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """ISO weeks missing from each country code's weekly testing series."""
    return week_gaps(landed(spark, folder, "testing_raw"))


def run_serving_contract_check_testing(spark: SparkSession, folder: str) -> DataFrame:
    """Processed weekly testing rows that would break a serving column limit, with the reasons."""
    cols = ["country", "country_code_2_digit", "country_code_3_digit", "year_week", "new_cases",
            "tests_done", "population", "testing_data_source"]
    return rejected_rows(_weekly_from(spark, folder), "testing", cols)


def run_load_serving_testing(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the serving testing table with this run's weekly rows, matched by name."""
    return load_serving(spark, _weekly_from(spark, folder), "testing", source=folder)


def run_report_testing_surveillance(spark: SparkSession, folder: str) -> DataFrame:
    """Testing surveillance page, read from the serving table; it is loaded first if it doesn't hold this folder's rows."""
    if serving_source(spark, "testing") != folder:
        run_load_serving_testing(spark, folder)
    return session.cut_lineage(testing_surveillance(read_serving(spark, "testing")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return.

_LONG = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"
_DOUBLE = (
    "CASE WHEN {c} = 'NaN' THEN 'NaN'::DOUBLE "
    "WHEN regexp_full_match({c}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST({c} AS DOUBLE) END"
)
_TEXT = "NULLIF({c}, '')"

TESTING_TYPED_SQL = f"""
SELECT {_TEXT.format(c='country')} AS country,
       {_TEXT.format(c='country_code')} AS country_code,
       {_TEXT.format(c='year_week')} AS year_week,
       {_LONG.format(c='new_cases')} AS new_cases,
       {_LONG.format(c='tests_done')} AS tests_done,
       {_LONG.format(c='population')} AS population,
       {_DOUBLE.format(c='testing_rate')} AS testing_rate,
       {_DOUBLE.format(c='positivity_rate')} AS positivity_rate,
       {_TEXT.format(c='testing_data_source')} AS testing_data_source,
       landed_file, landed_at
FROM testing_raw
"""

TESTING_WEEKLY_SQL = f"""
WITH t AS ({TESTING_TYPED_SQL}),
d AS (SELECT date AS the_date, year || '-W' || lpad(week_of_year::VARCHAR, 2, '0') AS label FROM calendar_lookup),
c AS (SELECT NULLIF(country_code_2_digit, '') AS code2, NULLIF(country_code_3_digit, '') AS code3 FROM country_lookup)
SELECT t.country, c.code2 AS country_code_2_digit, c.code3 AS country_code_3_digit, t.year_week,
       min(d.the_date) AS week_start_date, max(d.the_date) AS week_end_date,
       t.new_cases, t.tests_done, t.population, t.testing_rate, t.positivity_rate, t.testing_data_source
FROM t JOIN d ON t.year_week = d.label JOIN c ON t.country_code = c.code2
GROUP BY ALL
"""

CSV_SCAN_TYPED_SQL = f"""
SELECT country, country_code, year_week, new_cases, tests_done, population, testing_rate,
       positivity_rate, testing_data_source
FROM ({TESTING_TYPED_SQL})
"""

WEEK_BOUNDS_SQL = """
SELECT year || '-W' || lpad(week_of_year::VARCHAR, 2, '0') AS year_week,
       min(date) AS week_start_date, max(date) AS week_end_date, count(*) AS days
FROM calendar_lookup GROUP BY 1
"""

JOIN_CALENDAR_WEEK_SQL = """
SELECT t.country, t.country_code, t.year_week, t.new_cases, t.tests_done, t.population,
       t.testing_rate, t.positivity_rate, t.testing_data_source, d.date AS the_date
FROM testing_raw t
JOIN calendar_lookup d ON t.year_week = d.year || '-W' || lpad(d.week_of_year::VARCHAR, 2, '0')
"""

COLLAPSE_DUPLICATES_SQL = """
SELECT country, country_code, year_week, new_cases, tests_done, population, testing_rate,
       positivity_rate, testing_data_source, count(*) AS occurrences
FROM testing_raw GROUP BY ALL HAVING count(*) > 1
"""

TESTING_REVISION_CONFLICTS_SQL = """
WITH v AS (
  SELECT country_code, year_week, testing_data_source, new_cases, tests_done, population,
         testing_rate, positivity_rate, count(*) AS n, min(landed_at) AS f, max(landed_at) AS l
  FROM testing_raw GROUP BY ALL)
SELECT country_code, year_week, testing_data_source, count(*) AS versions, sum(n)::BIGINT AS rows,
       min(f) AS first_landed_at, max(l) AS last_landed_at
FROM v GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

POSITIVITY_RATE_CHECK_SQL = f"""
SELECT country_code, year_week, testing_data_source, new_cases, tests_done, positivity_rate,
       100.0 * new_cases / tests_done AS recomputed
FROM ({TESTING_TYPED_SQL})
WHERE new_cases IS NOT NULL AND tests_done IS NOT NULL AND positivity_rate IS NOT NULL
  AND tests_done > 0 AND NOT isnan(positivity_rate)
  AND abs(100.0 * new_cases / tests_done - positivity_rate) > 0.01
"""

SERVING_CONTRACT_CHECK_TESTING_SQL = f"""
WITH w AS ({TESTING_WEEKLY_SQL}),
r AS (
  SELECT *, list_filter([
      CASE WHEN length(country) > 100 THEN 'country_too_long' END,
      CASE WHEN length(country_code_2_digit) > 2 THEN 'code2_too_long' END,
      CASE WHEN length(country_code_3_digit) > 3 THEN 'code3_too_long' END,
      CASE WHEN length(year_week) > 8 THEN 'year_week_too_long' END,
      CASE WHEN length(testing_data_source) > 500 THEN 'source_too_long' END], lambda x: x IS NOT NULL) AS reasons
  FROM w)
SELECT country, country_code_2_digit, country_code_3_digit, year_week, new_cases, tests_done,
       population, testing_data_source, reasons
FROM r WHERE len(reasons) > 0
"""

LOAD_SERVING_TESTING_SQL = f"""
SELECT country, country_code_2_digit, country_code_3_digit, year_week, week_start_date,
       week_end_date, new_cases, tests_done, population, testing_data_source
FROM ({TESTING_WEEKLY_SQL})
WHERE coalesce(length(country) <= 100, true) AND coalesce(length(country_code_2_digit) <= 2, true)
  AND coalesce(length(country_code_3_digit) <= 3, true) AND coalesce(length(year_week) <= 8, true)
  AND coalesce(length(testing_data_source) <= 500, true)
"""

REPORT_TESTING_SURVEILLANCE_SQL = f"""
SELECT country_code_2_digit, year_week, min(week_start_date) AS week_start_date,
       sum(new_cases)::BIGINT AS new_cases, sum(tests_done)::BIGINT AS tests_done,
       max(population) AS population,
       CASE WHEN sum(tests_done) <> 0 THEN 100.0 * sum(new_cases) / sum(tests_done) END AS positivity_pct,
       CASE WHEN max(population) <> 0 THEN 100000.0 * sum(tests_done) / max(population) END AS tests_per_100k
FROM ({LOAD_SERVING_TESTING_SQL}) GROUP BY 1, 2
"""

_MONDAY = """CASE WHEN regexp_full_match(year_week, '[0-9]{4}-W[0-9]{2}')
  AND TRY_CAST(substr(year_week, 7, 2) AS INT) BETWEEN 1 AND week(make_date(TRY_CAST(substr(year_week, 1, 4) AS INT), 12, 28))
  THEN (make_date(TRY_CAST(substr(year_week, 1, 4) AS INT), 1, 4)
        - (isodow(make_date(TRY_CAST(substr(year_week, 1, 4) AS INT), 1, 4)) - 1)::INT
        + 7 * (TRY_CAST(substr(year_week, 7, 2) AS INT) - 1)) END"""

TESTING_WEEK_GAPS_SQL = f"""
WITH m AS (SELECT DISTINCT country_code, {_MONDAY} AS monday FROM testing_raw WHERE country_code IS NOT NULL),
p AS (SELECT * FROM m WHERE monday IS NOT NULL),
s AS (SELECT country_code, min(monday) AS f, max(monday) AS l FROM p GROUP BY 1),
c AS (SELECT country_code, unnest(generate_series(f + INTERVAL 7 DAY, l - INTERVAL 7 DAY, INTERVAL 7 DAY))::DATE AS monday
      FROM s WHERE l - f > 7)
SELECT c.country_code, strftime(c.monday, '%G-W%V') AS missing_week, c.monday AS week_monday
FROM c LEFT JOIN p ON c.country_code = p.country_code AND c.monday = p.monday
WHERE p.monday IS NULL
"""

TESTING_WEEKLY_ISO_SQL = TESTING_WEEKLY_SQL.replace(
    "year || '-W' || lpad(week_of_year::VARCHAR, 2, '0') AS label",
    "isoyear(date) || '-W' || lpad(week_of_year::VARCHAR, 2, '0') AS label",
)
