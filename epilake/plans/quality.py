"""Data-quality checks between the raw and processed layers.

Each check reads a feed once: the column profile computes every counter of
a feed in a single aggregate and unpivots the one-row result, and the key
checks reduce a feed to its distinct keys before touching the lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from epilake.functions.parsing import (
    DECIMAL_PATTERN,
    DIGITS_PATTERN,
    INTEGER_PATTERN,
    ISO_DAY_PATTERN,
    PLAIN_DECIMAL_PATTERN,
    parse_iso_day,
)
from epilake.functions.weeks import iso_label_monday
from epilake.operators.calendar import build_calendar
from epilake.plans.common import landed
from epilake.schemas import CASES_DEATHS_COLUMNS, HOSPITAL_COLUMNS, TESTING_COLUMNS
from epilake.sources.delimited import leading_columns

FEEDS = {
    "cases_deaths": ("cases_deaths_raw", CASES_DEATHS_COLUMNS),
    "hospital": ("hospital_raw", HOSPITAL_COLUMNS),
    "testing": ("testing_raw", TESTING_COLUMNS),
}

INTEGER_COLUMNS = {"daily_count", "new_cases", "tests_done", "population"}
RATE_COLUMNS = {"testing_rate", "positivity_rate"}


def _invalid(column: str):
    """True when a non-NULL, non-empty cell fails the column's intended type."""
    c = F.col(column)
    if column in INTEGER_COLUMNS:
        ok = c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull()
    elif column == "date":
        ok = c.rlike(ISO_DAY_PATTERN) & c.try_cast("date").isNotNull()
    elif column == "value":
        ok = c.rlike(PLAIN_DECIMAL_PATTERN)
    elif column in RATE_COLUMNS:
        ok = c.rlike(DECIMAL_PATTERN) | (c == F.lit("NaN"))
    else:
        return F.lit(False)
    return c.isNotNull() & (c != F.lit("")) & ~ok


def column_profile(feed: str, raw: DataFrame, columns: list[str]) -> DataFrame:
    """Rows, NULL cells, empty cells and invalid cells per column of one feed."""
    counters = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        counters += [
            F.count(F.when(F.col(c).isNull(), 1)).alias(f"n{i}"),
            F.count(F.when(F.col(c) == F.lit(""), 1)).alias(f"e{i}"),
            F.count(F.when(_invalid(c), 1)).alias(f"i{i}"),
        ]
    one_row = raw.agg(*counters)
    per_column = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"),
                 F.col(f"e{i}").alias("empties"), F.col(f"i{i}").alias("invalid"))
        for i, c in enumerate(columns)
    ]))
    return one_row.select(F.lit(feed).alias("feed"), "rows", per_column.alias("p")).select(
        "feed", "p.column_name", "rows", "p.nulls", "p.empties", "p.invalid"
    )


def feed_quality_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """The column profile of every feed, one row per feed and column."""
    out = None
    for feed, (_, columns) in FEEDS.items():
        part = column_profile(feed, feeds[feed], columns)
        out = part if out is None else out.unionByName(part)
    return out


def landed_file_inventory(cases: DataFrame, hospital: DataFrame, testing: DataFrame) -> DataFrame:
    """One row per landed file over the three feeds, with rows, arrival span and reported-date span."""
    dated = (
        cases.select("landed_file", "landed_at", parse_iso_day("date").alias("d"))
        .unionByName(hospital.select("landed_file", "landed_at", parse_iso_day("date").alias("d")))
        .unionByName(testing.select("landed_file", "landed_at", iso_label_monday(F.col("year_week")).alias("d")))
    )
    return dated.groupBy("landed_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.min("d").alias("min_date"),
        F.max("d").alias("max_date"),
    )


def unmatched_keys(feed: str, raw: DataFrame, column: str, lookup: DataFrame, key: str) -> DataFrame:
    """Distinct values of a feed's country column that the lookup cannot resolve, with their row counts.

    The feed is reduced to its distinct values first, so the anti join only
    ever sees a few hundred keys, however large the feed.
    """
    counts = raw.groupBy(F.col(column).alias("unmatched_value")).agg(F.count(F.lit(1)).alias("rows"))
    keys = lookup.select(F.col(key).alias("k")).where(F.col("k").isNotNull()).distinct()
    missing = counts.join(keys, counts["unmatched_value"] == keys["k"], "left_anti")
    return missing.select(F.lit(feed).alias("feed"), "unmatched_value", "rows")


def lookup_conformance(lookup: DataFrame) -> DataFrame:
    """Lookup rows that fail a check, with the failed checks in a fixed order.

    The lookup is a small fixed dimension, so the repeat counts use windows
    over it directly.
    """
    c2, c3 = F.col("country_code_2_digit"), F.col("country_code_3_digit")
    n2 = F.count(F.lit(1)).over(Window.partitionBy(c2))
    n3 = F.count(F.lit(1)).over(Window.partitionBy(c3))
    pop_ok = F.coalesce(F.trim(F.col("population")).rlike(DIGITS_PATTERN), F.lit(False))
    problems = F.array_compact(F.array(
        F.when(c2.isNull() | (F.length(c2) != 2), F.lit("code2_not_2_chars")),
        F.when(c3.isNull() | (F.length(c3) != 3), F.lit("code3_not_3_chars")),
        F.when(c2.isNotNull() & (n2 > 1), F.lit("code2_repeated")),
        F.when(c3.isNotNull() & (n3 > 1), F.lit("code3_repeated")),
        F.when(~pop_ok, F.lit("population_not_integer")),
    ))
    return (
        lookup.select("country", "country_code_2_digit", "country_code_3_digit", problems.alias("problems"))
        .where(F.size("problems") > 0)
    )


def indicator_variants(feed: str, raw: DataFrame, labels: list[str]) -> DataFrame:
    """Indicator texts that are not exactly one of ``labels``, with row counts and the label they resemble.

    The jobs keep only exact labels, so these rows are dropped. A text
    resembles a label when it equals it after lower-casing, trimming and
    collapsing runs of spaces.
    """
    counts = raw.groupBy("indicator").agg(F.count(F.lit(1)).alias("rows"))
    unknown = counts.where(F.col("indicator").isNull() | ~F.col("indicator").isin(labels))
    normal = F.lower(F.trim(F.regexp_replace(F.col("indicator"), r"\s+", " ")))
    resembles = F.lit(None).cast("string")
    for label in reversed(labels):
        resembles = F.when(normal == F.lit(label.lower()), F.lit(label)).otherwise(resembles)
    return unknown.select(F.lit(feed).alias("feed"), "indicator", "rows", resembles.alias("resembles"))


CALENDAR_COLUMNS = [
    "date_key", "year", "month", "day", "day_name", "day_of_year", "week_of_month",
    "week_of_year", "month_name", "year_month", "year_week",
]


def calendar_conformance(calendar: DataFrame) -> DataFrame:
    """Days of the calendar lookup's span where the lookup disagrees with a generated calendar.

    The calendar is regenerated from the lookup's first to last date; a day
    missing from the lookup is 'missing_day', and every column whose value
    differs is named in ``problems``, in column order.
    """
    span = calendar.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    if span is None or span["first"] is None:
        return calendar.sparkSession.createDataFrame([], "date date, problems array<string>")
    expected = build_calendar(calendar.sparkSession, str(span["first"]), str(span["last"]))
    e, c = expected.alias("e"), calendar.alias("c")
    joined = e.join(c, F.col("e.date") == F.col("c.date"), "full_outer")
    checks = [F.when(F.col("c.date").isNull(), F.lit("missing_day"))] + [
        F.when(F.col("c.date").isNotNull() & ~F.col(f"e.{name}").eqNullSafe(F.col(f"c.{name}")), F.lit(name))
        for name in CALENDAR_COLUMNS
    ]
    return (
        joined.select(F.coalesce(F.col("e.date"), F.col("c.date")).alias("date"),
                      F.array_compact(F.array(*checks)).alias("problems"))
        .where(F.size("problems") > 0)
    )


# ---------------------------------------------------------------------------
# Jobs over the landed tables of one input folder.


def run_raw_feed_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL, empty and invalid cell counts per feed and column."""
    return feed_quality_profile({feed: landed(spark, folder, table) for feed, (table, _) in FEEDS.items()})


def run_landed_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """One row per landed feed file with its rows, arrival span and reported-date span."""
    return landed_file_inventory(
        landed(spark, folder, "cases_deaths_raw"), landed(spark, folder, "hospital_raw"),
        landed(spark, folder, "testing_raw"),
    )


def run_unmatched_country_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Country codes and names in the feeds that the lookup cannot resolve, with row counts."""
    lookup = landed(spark, folder, "country_lookup")
    return (
        unmatched_keys("cases_deaths", landed(spark, folder, "cases_deaths_raw"), "country_code", lookup,
                       "country_code_3_digit")
        .unionByName(unmatched_keys("hospital", landed(spark, folder, "hospital_raw"), "country", lookup, "country"))
        .unionByName(unmatched_keys("testing", landed(spark, folder, "testing_raw"), "country_code", lookup,
                                    "country_code_2_digit"))
    )


def run_country_lookup_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup rows with repeated codes, wrong code lengths or unusable populations."""
    return lookup_conformance(landed(spark, folder, "country_lookup"))


def run_indicator_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator texts that miss a known label, with row counts and the label they resemble."""
    from epilake.plans.cases import INDICATORS
    from epilake.plans.hospital import DAILY_INDICATORS, WEEKLY_INDICATORS

    return indicator_variants("cases_deaths", landed(spark, folder, "cases_deaths_raw"), list(INDICATORS)).unionByName(
        indicator_variants("hospital", landed(spark, folder, "hospital_raw"),
                           list(DAILY_INDICATORS) + list(WEEKLY_INDICATORS))
    )


def run_calendar_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Days where the calendar lookup disagrees with a calendar generated for its span."""
    return calendar_conformance(landed(spark, folder, "calendar_lookup"))


def run_csv_scan_leading_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The first three columns of the country lookup, empty text as NULL; wider rows are tolerated."""
    return leading_columns(landed(spark, folder, "country_lookup"),
                           ["country", "country_code_2_digit", "country_code_3_digit"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return.

UNMATCHED_COUNTRY_KEYS_SQL = """
SELECT 'cases_deaths' AS feed, country_code AS unmatched_value, count(*) AS rows FROM cases_deaths_raw
WHERE country_code IS NULL OR country_code NOT IN (SELECT country_code_3_digit FROM country_lookup WHERE country_code_3_digit IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'hospital', country, count(*) FROM hospital_raw
WHERE country IS NULL OR country NOT IN (SELECT country FROM country_lookup WHERE country IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'testing', country_code, count(*) FROM testing_raw
WHERE country_code IS NULL OR country_code NOT IN (SELECT country_code_2_digit FROM country_lookup WHERE country_code_2_digit IS NOT NULL)
GROUP BY 2
"""

COUNTRY_LOOKUP_CONFORMANCE_SQL = """
WITH c AS (SELECT *, count(*) OVER (PARTITION BY country_code_2_digit) AS n2,
                     count(*) OVER (PARTITION BY country_code_3_digit) AS n3 FROM country_lookup),
p AS (SELECT country, country_code_2_digit, country_code_3_digit, list_filter([
        CASE WHEN country_code_2_digit IS NULL OR length(country_code_2_digit) <> 2 THEN 'code2_not_2_chars' END,
        CASE WHEN country_code_3_digit IS NULL OR length(country_code_3_digit) <> 3 THEN 'code3_not_3_chars' END,
        CASE WHEN country_code_2_digit IS NOT NULL AND n2 > 1 THEN 'code2_repeated' END,
        CASE WHEN country_code_3_digit IS NOT NULL AND n3 > 1 THEN 'code3_repeated' END,
        CASE WHEN NOT coalesce(regexp_full_match(trim(population, ' '), '[0-9]+'), false) THEN 'population_not_integer' END],
      lambda x: x IS NOT NULL) AS problems FROM c)
SELECT * FROM p WHERE len(problems) > 0
"""

CSV_SCAN_LEADING_COLUMNS_SQL = """
SELECT NULLIF(country, '') AS country, NULLIF(country_code_2_digit, '') AS country_code_2_digit,
       NULLIF(country_code_3_digit, '') AS country_code_3_digit
FROM country_lookup
"""

_MONDAY = """CASE WHEN regexp_full_match(year_week, '[0-9]{4}-W[0-9]{2}')
  AND TRY_CAST(substr(year_week, 7, 2) AS INT) BETWEEN 1 AND week(make_date(TRY_CAST(substr(year_week, 1, 4) AS INT), 12, 28))
  THEN (make_date(TRY_CAST(substr(year_week, 1, 4) AS INT), 1, 4)
        - (isodow(make_date(TRY_CAST(substr(year_week, 1, 4) AS INT), 1, 4)) - 1)::INT
        + 7 * (TRY_CAST(substr(year_week, 7, 2) AS INT) - 1)) END"""
_DAY = "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END"

LANDED_FILE_INVENTORY_SQL = f"""
WITH u AS (
  SELECT landed_file, landed_at, {_DAY} AS d FROM cases_deaths_raw
  UNION ALL SELECT landed_file, landed_at, {_DAY} FROM hospital_raw
  UNION ALL SELECT landed_file, landed_at, {_MONDAY} FROM testing_raw)
SELECT landed_file, count(*) AS rows, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       min(d)::DATE AS min_date, max(d)::DATE AS max_date
FROM u GROUP BY 1
"""


def _profile_sql() -> str:
    """One SELECT per feed column, counting NULL, empty and invalid cells."""
    checks = {
        "integer": "regexp_full_match({c}, '[+-]?[0-9]+') AND TRY_CAST({c} AS BIGINT) IS NOT NULL",
        "date": "regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST({c} AS DATE) IS NOT NULL",
        "value": "regexp_full_match({c}, '[+-]?[0-9]+([.][0-9]+)?')",
        "rate": "regexp_full_match({c}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') OR {c} = 'NaN'",
    }
    parts = []
    for feed, (table, columns) in FEEDS.items():
        for c in columns:
            kind = ("integer" if c in INTEGER_COLUMNS else "date" if c == "date" else
                    "value" if c == "value" else "rate" if c in RATE_COLUMNS else None)
            invalid = "0" if kind is None else (
                f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> '' AND NOT coalesce({checks[kind].format(c=c)}, false))"
            )
            parts.append(
                f"SELECT '{feed}' AS feed, '{c}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) FILTER (WHERE {c} = '') AS empties, "
                f"{invalid} AS invalid FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


RAW_FEED_QUALITY_PROFILE_SQL = _profile_sql()

CALENDAR_CONFORMANCE_SQL = """
WITH s AS (SELECT min(date) AS f, max(date) AS l FROM calendar_lookup),
g AS (SELECT d::DATE AS date FROM s, generate_series(f, l, INTERVAL 1 DAY) t(d)),
e AS (SELECT date, strftime(date, '%Y%m%d')::INTEGER AS date_key, year(date)::INTEGER AS year,
             month(date)::INTEGER AS month, day(date)::INTEGER AS day, dayname(date) AS day_name,
             dayofyear(date)::BIGINT AS day_of_year, ((day(date) - 1) // 7 + 1)::BIGINT AS week_of_month,
             week(date)::BIGINT AS week_of_year, monthname(date) AS month_name,
             (year(date) * 100 + month(date))::INTEGER AS year_month,
             (year(date) * 100 + week(date))::INTEGER AS year_week FROM g),
j AS (SELECT coalesce(e.date, c.date) AS date, list_filter([
        CASE WHEN c.date IS NULL THEN 'missing_day' END,
        CASE WHEN c.date IS NOT NULL AND e.date_key IS DISTINCT FROM c.date_key THEN 'date_key' END,
        CASE WHEN c.date IS NOT NULL AND e.year IS DISTINCT FROM c.year THEN 'year' END,
        CASE WHEN c.date IS NOT NULL AND e.month IS DISTINCT FROM c.month THEN 'month' END,
        CASE WHEN c.date IS NOT NULL AND e.day IS DISTINCT FROM c.day THEN 'day' END,
        CASE WHEN c.date IS NOT NULL AND e.day_name IS DISTINCT FROM c.day_name THEN 'day_name' END,
        CASE WHEN c.date IS NOT NULL AND e.day_of_year IS DISTINCT FROM c.day_of_year THEN 'day_of_year' END,
        CASE WHEN c.date IS NOT NULL AND e.week_of_month IS DISTINCT FROM c.week_of_month THEN 'week_of_month' END,
        CASE WHEN c.date IS NOT NULL AND e.week_of_year IS DISTINCT FROM c.week_of_year THEN 'week_of_year' END,
        CASE WHEN c.date IS NOT NULL AND e.month_name IS DISTINCT FROM c.month_name THEN 'month_name' END,
        CASE WHEN c.date IS NOT NULL AND e.year_month IS DISTINCT FROM c.year_month THEN 'year_month' END,
        CASE WHEN c.date IS NOT NULL AND e.year_week IS DISTINCT FROM c.year_week THEN 'year_week' END],
      lambda x: x IS NOT NULL) AS problems
      FROM e FULL OUTER JOIN calendar_lookup c ON e.date = c.date)
SELECT date, problems FROM j WHERE len(problems) > 0
"""

INDICATOR_VARIANTS_SQL = """
WITH known(feed, label) AS (VALUES ('cases_deaths', 'confirmed cases'), ('cases_deaths', 'deaths'),
        ('hospital', 'Daily hospital occupancy'), ('hospital', 'Daily ICU occupancy'),
        ('hospital', 'Weekly new hospital admissions per 100k'), ('hospital', 'Weekly new ICU admissions per 100k')),
f AS (SELECT 'cases_deaths' AS feed, indicator, count(*) AS rows FROM cases_deaths_raw GROUP BY 2
      UNION ALL SELECT 'hospital', indicator, count(*) FROM hospital_raw GROUP BY 2)
SELECT f.feed, f.indicator, f.rows,
       (SELECT min(k.label) FROM known k WHERE k.feed = f.feed
          AND lower(trim(regexp_replace(f.indicator, '\\s+', ' ', 'g'))) = lower(k.label)) AS resembles
FROM f
WHERE f.indicator IS NULL OR f.indicator NOT IN (SELECT label FROM known k WHERE k.feed = f.feed)
"""
