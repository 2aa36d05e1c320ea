"""Daily hospital and ICU occupancy: the processed table, its load and its reports.

The hospital feed names countries only by their name, so codes and
population come from a left lookup by exact name. Occupancy values are
decimal text ('12', '12.0', '12.5'); they are summed exactly as decimals and
rounded once per group, so repeated and revised rows all count without
floating-point drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake import session
from epilake.functions.parsing import (
    empty_as_null,
    parse_iso_day,
    parse_plain_decimal,
    round_half_away,
    safe_ratio,
)
from epilake.functions.weeks import iso_week_label
from epilake.operators.lookups import countries_by, with_country
from epilake.operators.reshape import pivot_sum
from epilake.operators.serving import load_serving, read_serving, rejected_rows, serving_source
from epilake.plans.common import landed, publish_csv

# Indicator labels of the feed and the measure column each one fills.
DAILY_INDICATORS = {
    "Daily hospital occupancy": "hospital_occupancy_count",
    "Daily ICU occupancy": "icu_occupancy_count",
}
WEEKLY_INDICATORS = {
    "Weekly new hospital admissions per 100k": "hospital_per_100k",
    "Weekly new ICU admissions per 100k": "icu_per_100k",
}

def keep_indicators(raw: DataFrame, labels) -> DataFrame:
    """Rows whose indicator is exactly one of ``labels`` (case and spaces matter)."""
    return raw.where(F.col("indicator").isin(list(labels)))


def lookup_country_name(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every feed row with both codes and the population from a left match by exact country name."""
    return with_country(
        raw, countries_by(lookup, "country"), on="country", key="country",
        take=["country_code_2_digit", "country_code_3_digit", "population"],
    )


def cast_to_schema(raw: DataFrame) -> DataFrame:
    """The feed's text typed without dropping rows: a date, a one-decimal value, text with '' as NULL."""
    return raw.select(
        empty_as_null("country").alias("country"),
        empty_as_null("indicator").alias("indicator"),
        parse_iso_day("date").alias("reported_date"),
        empty_as_null("year_week").alias("year_week"),
        parse_plain_decimal("value", 18, 1).alias("value"),
        empty_as_null("source").alias("source"),
        empty_as_null("url").alias("url"),
        "landed_at",
    )


# The daily table has one row for each of these.
DAILY_KEY = ["country", "reported_date", "source"]


def occupancy_sums(raw: DataFrame) -> DataFrame:
    """Exact sums of hospital and ICU occupancy per country, day and source."""
    daily = keep_indicators(raw, DAILY_INDICATORS).select(
        "country", "indicator", "source",
        parse_iso_day("date").alias("reported_date"),
        parse_plain_decimal("value").alias("value"),
    )
    return pivot_sum(daily, DAILY_KEY, "indicator", "value", DAILY_INDICATORS)


def with_codes(sums: DataFrame, lookup: DataFrame) -> DataFrame:
    """The daily table from its sums: rounded to whole numbers, with codes and population by country name."""
    coded = with_country(
        sums, countries_by(lookup, "country"), on="country", key="country",
        take=["country_code_2_digit", "country_code_3_digit", "population"],
    )
    return coded.select(
        "country", "country_code_2_digit", "country_code_3_digit", "population", "reported_date",
        round_half_away("hospital_occupancy_count").alias("hospital_occupancy_count"),
        round_half_away("icu_occupancy_count").alias("icu_occupancy_count"),
        "source",
    )


def hospital_daily(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per country, day and source with hospital and ICU occupancy summed and rounded."""
    return with_codes(occupancy_sums(raw), lookup)


def per_country_day(daily: DataFrame) -> DataFrame:
    """Occupancy per country and day, summed over sources; days without a date are left out."""
    return (
        daily.where(F.col("reported_date").isNotNull())
        .groupBy("country", "reported_date")
        .agg(
            F.sum("hospital_occupancy_count").alias("hospital"),
            F.sum("icu_occupancy_count").alias("icu"),
        )
    )


def occupancy_peaks(daily: DataFrame) -> DataFrame:
    """Each country's highest daily hospital and ICU totals and the first day reaching them."""
    days = per_country_day(daily)

    def first_peak(measure: str):
        # The greatest (value, -day) is the greatest value on its earliest day.
        order = F.when(
            F.col(measure).isNotNull(), F.struct(F.col(measure), F.negative(F.unix_date("reported_date")))
        )
        return F.max_by(F.col("reported_date"), order)

    g = days.groupBy("country").agg(
        F.max("hospital").alias("peak_hospital"),
        F.max("icu").alias("peak_icu"),
        first_peak("hospital").alias("h_day"),
        first_peak("icu").alias("i_day"),
    )
    return g.where(F.col("peak_hospital").isNotNull() | F.col("peak_icu").isNotNull()).select(
        "country",
        "peak_hospital",
        F.when(F.col("peak_hospital").isNotNull(), F.col("h_day")).alias("peak_hospital_date"),
        "peak_icu",
        F.when(F.col("peak_icu").isNotNull(), F.col("i_day")).alias("peak_icu_date"),
    )


def weekly_occupancy(daily: DataFrame) -> DataFrame:
    """Average daily occupancy per country and ISO week, from per-day totals over sources."""
    days = per_country_day(daily)
    return (
        days.groupBy("country", iso_week_label(F.col("reported_date")).alias("iso_week"))
        .agg(
            F.avg("hospital").alias("avg_hospital"),
            F.avg("icu").alias("avg_icu"),
            F.count(F.when(F.col("hospital").isNotNull() | F.col("icu").isNotNull(), F.lit(1))).alias("days_reported"),
        )
    )


def weekly_admissions(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Average weekly admissions per 100k per country, ISO week label and source."""
    weekly = keep_indicators(raw, WEEKLY_INDICATORS).where(
        F.col("year_week").isNotNull() & (F.col("year_week") != "")
    ).select("country", "indicator", "year_week", "source", parse_plain_decimal("value").alias("value"))
    coded = with_country(weekly, countries_by(lookup, "country"), on="country", key="country", take=["country_code_2_digit"])
    measures = [
        F.avg(F.when(F.col("indicator") == F.lit(label), F.col("value").cast("double"))).alias(column)
        for label, column in WEEKLY_INDICATORS.items()
    ]
    return coded.groupBy("country", "country_code_2_digit", "year_week", "source").agg(*measures)


def hospital_strain(daily: DataFrame) -> DataFrame:
    """Hospital and ICU occupancy per country and day (summed over sources only) with the ICU share."""
    days = per_country_day(daily)
    return days.select(
        "country", "reported_date",
        F.col("hospital").alias("hospital_occupancy"),
        F.col("icu").alias("icu_occupancy"),
        safe_ratio(F.col("icu"), F.col("hospital")).alias("icu_share"),
    )


# ---------------------------------------------------------------------------
# Jobs over the landed tables of one input folder.


def _daily_from(spark: SparkSession, folder: str) -> DataFrame:
    return hospital_daily(landed(spark, folder, "hospital_raw"), landed(spark, folder, "country_lookup"))


def run_hospital_admissions_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The daily hospital job: compute, replace the processed folder, return the rows."""
    return publish_csv(
        _daily_from(spark, folder), session.zone_path(spark, "processed", "hospital_admissions_daily")
    )


def run_filter_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Hospital feed rows of the daily hospital and ICU occupancy indicators only."""
    return keep_indicators(landed(spark, folder, "hospital_raw"), DAILY_INDICATORS)


def run_cast_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The hospital feed typed without dropping rows."""
    return cast_to_schema(landed(spark, folder, "hospital_raw"))


def run_lookup_country_name(spark: SparkSession, folder: str) -> DataFrame:
    """Every hospital row with both codes and the population from an exact name match, unmatched rows kept."""
    return lookup_country_name(landed(spark, folder, "hospital_raw"), landed(spark, folder, "country_lookup"))


def run_hospital_occupancy_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's highest daily hospital and ICU occupancy and the first day reaching it."""
    return occupancy_peaks(_daily_from(spark, folder))


def run_weekly_hospital_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Average daily hospital and ICU occupancy per country and ISO week."""
    return weekly_occupancy(_daily_from(spark, folder))


def run_hospital_weekly_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Average weekly admissions per 100k per country, week label and source."""
    return weekly_admissions(landed(spark, folder, "hospital_raw"), landed(spark, folder, "country_lookup"))


def run_serving_contract_check_hospital(spark: SparkSession, folder: str) -> DataFrame:
    """Processed daily hospital rows that would break a serving column limit, with the reasons."""
    return rejected_rows(_daily_from(spark, folder), "hospital_admissions_daily", ["country", "reported_date", "source"])


def run_load_serving_hospital_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the serving hospital_admissions_daily table with this run's rows."""
    return load_serving(spark, _daily_from(spark, folder), "hospital_admissions_daily", source=folder)


def run_report_hospital_strain(spark: SparkSession, folder: str) -> DataFrame:
    """Infrastructure strain page, read from the serving table; it is loaded first if it doesn't hold this folder's rows."""
    if serving_source(spark, "hospital_admissions_daily") != folder:
        run_load_serving_hospital_daily(spark, folder)
    return session.cut_lineage(hospital_strain(read_serving(spark, "hospital_admissions_daily")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return.

_DAY = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END"
_DEC = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST({c} AS DECIMAL(30,8)) END"
_POP = "CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}, ' ') AS BIGINT) END"

_COUNTRIES = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY country ORDER BY country_code_2_digit NULLS LAST,
        country_code_3_digit NULLS LAST, population NULLS LAST) AS n FROM country_lookup) WHERE n = 1)"""

LOOKUP_COUNTRY_NAME_SQL = f"""
WITH c AS {_COUNTRIES}
SELECT t.*, c.country_code_2_digit, c.country_code_3_digit, {_POP.format(c='c.population')} AS population
FROM hospital_raw t LEFT JOIN c ON t.country = c.country
"""

FILTER_INDICATORS_SQL = """
SELECT * FROM hospital_raw WHERE indicator IN ('Daily hospital occupancy', 'Daily ICU occupancy')
"""

CAST_TO_SCHEMA_SQL = f"""
SELECT NULLIF(country, '') AS country, NULLIF(indicator, '') AS indicator, {_DAY.format(c='date')} AS reported_date,
       NULLIF(year_week, '') AS year_week, CASE WHEN regexp_full_match(value, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(value AS DECIMAL(18,1)) END AS value,
       NULLIF(source, '') AS source, NULLIF(url, '') AS url, landed_at
FROM hospital_raw
"""

HOSPITAL_ADMISSIONS_DAILY_SQL = f"""
WITH t AS (SELECT country, indicator, source, {_DAY.format(c='date')} AS reported_date, {_DEC.format(c='value')} AS value
           FROM hospital_raw WHERE indicator IN ('Daily hospital occupancy', 'Daily ICU occupancy')),
c AS {_COUNTRIES}
SELECT t.country, c.country_code_2_digit, c.country_code_3_digit, {_POP.format(c='c.population')} AS population,
       t.reported_date,
       round(sum(CASE WHEN t.indicator = 'Daily hospital occupancy' THEN t.value END))::BIGINT AS hospital_occupancy_count,
       round(sum(CASE WHEN t.indicator = 'Daily ICU occupancy' THEN t.value END))::BIGINT AS icu_occupancy_count,
       t.source
FROM t LEFT JOIN c ON t.country = c.country
GROUP BY t.country, c.country_code_2_digit, c.country_code_3_digit, c.population, t.reported_date, t.source
"""

_PER_DAY = f"""
SELECT country, reported_date, sum(hospital_occupancy_count) AS hospital, sum(icu_occupancy_count) AS icu
FROM ({HOSPITAL_ADMISSIONS_DAILY_SQL}) WHERE reported_date IS NOT NULL GROUP BY 1, 2
"""

HOSPITAL_OCCUPANCY_PEAKS_SQL = f"""
WITH d AS ({_PER_DAY})
SELECT country, max(hospital)::BIGINT AS peak_hospital,
       min(reported_date) FILTER (WHERE hospital = (SELECT max(hospital) FROM d d2 WHERE d2.country IS NOT DISTINCT FROM d.country)) AS peak_hospital_date,
       max(icu)::BIGINT AS peak_icu,
       min(reported_date) FILTER (WHERE icu = (SELECT max(icu) FROM d d2 WHERE d2.country IS NOT DISTINCT FROM d.country)) AS peak_icu_date
FROM d GROUP BY country HAVING max(hospital) IS NOT NULL OR max(icu) IS NOT NULL
"""

WEEKLY_HOSPITAL_OCCUPANCY_SQL = f"""
SELECT country, strftime(reported_date, '%G-W%V') AS iso_week, avg(hospital) AS avg_hospital, avg(icu) AS avg_icu,
       count(*) FILTER (WHERE hospital IS NOT NULL OR icu IS NOT NULL) AS days_reported
FROM ({_PER_DAY}) GROUP BY 1, 2
"""

HOSPITAL_WEEKLY_ADMISSIONS_SQL = f"""
WITH c AS {_COUNTRIES}
SELECT t.country, c.country_code_2_digit, t.year_week, t.source,
       avg(CASE WHEN t.indicator = 'Weekly new hospital admissions per 100k' THEN ({_DEC.format(c='t.value')})::DOUBLE END) AS hospital_per_100k,
       avg(CASE WHEN t.indicator = 'Weekly new ICU admissions per 100k' THEN ({_DEC.format(c='t.value')})::DOUBLE END) AS icu_per_100k
FROM hospital_raw t LEFT JOIN c ON t.country = c.country
WHERE t.indicator IN ('Weekly new hospital admissions per 100k', 'Weekly new ICU admissions per 100k')
  AND t.year_week IS NOT NULL AND t.year_week <> ''
GROUP BY 1, 2, 3, 4
"""

SERVING_CONTRACT_CHECK_HOSPITAL_SQL = f"""
WITH r AS (
  SELECT *, list_filter([
      CASE WHEN length(country) > 100 THEN 'country_too_long' END,
      CASE WHEN length(country_code_2_digit) > 2 THEN 'code2_too_long' END,
      CASE WHEN length(country_code_3_digit) > 3 THEN 'code3_too_long' END,
      CASE WHEN length(source) > 500 THEN 'source_too_long' END], lambda x: x IS NOT NULL) AS reasons
  FROM ({HOSPITAL_ADMISSIONS_DAILY_SQL}))
SELECT country, reported_date, source, reasons FROM r WHERE len(reasons) > 0
"""

LOAD_SERVING_HOSPITAL_DAILY_SQL = f"""
SELECT * FROM ({HOSPITAL_ADMISSIONS_DAILY_SQL})
WHERE coalesce(length(country) <= 100, true) AND coalesce(length(country_code_2_digit) <= 2, true)
  AND coalesce(length(country_code_3_digit) <= 3, true) AND coalesce(length(source) <= 500, true)
"""

REPORT_HOSPITAL_STRAIN_SQL = f"""
SELECT country, reported_date, sum(hospital_occupancy_count)::BIGINT AS hospital_occupancy,
       sum(icu_occupancy_count)::BIGINT AS icu_occupancy,
       CASE WHEN sum(hospital_occupancy_count) <> 0 THEN sum(icu_occupancy_count)::DOUBLE / sum(hospital_occupancy_count) END AS icu_share
FROM ({LOAD_SERVING_HOSPITAL_DAILY_SQL}) WHERE reported_date IS NOT NULL GROUP BY 1, 2
"""
