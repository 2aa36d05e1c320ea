"""Accounts for every feed row between the raw and the processed layer.

Each processed job drops some rows: other indicators, cells that are no number,
keys without a match. Here each row gets the first reason that applies, judged
with the jobs' own parsers and lookups, or counts as kept. Lookups are reduced
to their distinct keys first, so no row is lost or doubled on the way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from epilake.functions.parsing import parse_iso_day, parse_long, parse_plain_decimal
from epilake.operators.calendar import week_bounds
from epilake.plans.cases import INDICATORS
from epilake.plans.common import landed
from epilake.plans.hospital import DAILY_INDICATORS
from epilake.plans.population import BANDS, band_values
from epilake.plans.testing import TESTING_TYPED_SQL, narrow_countries, typed_testing
from epilake.schemas import TESTING_COLUMNS


def _counted(rows: DataFrame, outcome: Column) -> DataFrame:
    return rows.groupBy(outcome.alias("outcome")).agg(F.count("*").alias("rows"))


def indicator_outcomes(raw: DataFrame, labels: list[str], value: Column) -> DataFrame:
    """Rows per outcome of a feed whose job sums the values of some indicators per day."""
    outcome = (
        F.when(~F.coalesce(F.col("indicator").isin(labels), F.lit(False)), "other_indicator")
        .when(value.isNull(), "no_value").when(parse_iso_day("date").isNull(), "no_date").otherwise("kept")
    )
    return _counted(raw, outcome)


def testing_outcomes(raw: DataFrame, calendar: DataFrame, lookup: DataFrame) -> DataFrame:
    """Rows per outcome of the weekly testing job; of equal rows one is kept."""
    sets = typed_testing(raw).groupBy(*TESTING_COLUMNS).agg(F.count("*").alias("n"))
    weeks = week_bounds(calendar).select("year_week", F.lit(True).alias("has_week"))
    codes = narrow_countries(lookup).select(F.col("country_code_2_digit").alias("country_code"), F.lit(True).alias("has_country"))
    joined = sets.join(weeks, "year_week", "left").join(codes.distinct(), "country_code", "left")
    repeated = F.when(F.col("has_week") & F.col("has_country"), F.col("n") - 1).otherwise(0)
    outcome = F.when(F.col("has_week").isNull(), "no_week").when(F.col("has_country").isNull(), "no_country").otherwise("kept")
    parts = F.array(
        F.struct(outcome.alias("outcome"), (F.col("n") - repeated).alias("rows")),
        F.struct(F.lit("repeated").alias("outcome"), repeated.cast("long").alias("rows")),
    )
    return joined.select(F.inline(parts)).where("rows > 0").groupBy("outcome").agg(F.sum("rows").alias("rows"))


def population_outcomes(lines: DataFrame, lookup: DataFrame, year: int = 2019) -> DataFrame:
    """Data lines per outcome of the population job."""
    codes = lookup.select(F.col("country_code_2_digit").alias("geo_code"), F.lit(True).alias("has_country")).distinct()
    outcome = (
        F.when(F.col("geo_code").isNull() | (F.length("geo_code") != 2), "other_area")
        .when(F.col("has_country").isNull(), "no_country")
        .when(~F.coalesce(F.col("age_group").isin(list(BANDS)), F.lit(False)), "other_indicator")
        .when(F.col("pct").isNull(), "no_value").otherwise("kept")
    )
    return _counted(band_values(lines, year).join(codes, "geo_code", "left"), outcome)


def reconcile(feeds: dict[str, DataFrame]) -> DataFrame:
    """The outcomes of several feeds in one table, with each outcome's share of its feed."""
    table = None
    for feed, outcomes in feeds.items():
        part = outcomes.select(F.lit(feed).alias("feed"), "outcome", "rows")
        table = part if table is None else table.unionByName(part)
    all_rows = F.sum("rows").over(Window.partitionBy("feed"))
    return table.select("feed", "outcome", "rows", (F.col("rows") / all_rows).alias("share"))


def run_layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """For each feed, how many rows its processed job keeps, and why it loses the others."""
    lookup = landed(spark, folder, "country_lookup")
    return reconcile({
        "cases_deaths": indicator_outcomes(landed(spark, folder, "cases_deaths_raw"), list(INDICATORS), parse_long("daily_count")),
        "hospital": indicator_outcomes(landed(spark, folder, "hospital_raw"), list(DAILY_INDICATORS), parse_plain_decimal("value")),
        "testing": testing_outcomes(landed(spark, folder, "testing_raw"), landed(spark, folder, "calendar_lookup"), lookup),
        "population": population_outcomes(landed(spark, folder, "population_tsv"), lookup),
    })


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the job above returns.

_DATE = "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END"
_PERCENT = "trim(regexp_replace(string_split(line, chr(9))[4], '[a-z]', '', 'g'))"

LAYER_RECONCILIATION_SQL = f"""
WITH t AS (
  SELECT *, year_week IN (SELECT year || '-W' || lpad(week_of_year::VARCHAR, 2, '0') FROM calendar_lookup) AS has_week,
         country_code IN (SELECT country_code_2_digit FROM country_lookup) AS has_country,
         row_number() OVER (PARTITION BY country, country_code, year_week, new_cases, tests_done, population, testing_rate,
                                         positivity_rate, testing_data_source) AS n
  FROM ({TESTING_TYPED_SQL})),
p AS (SELECT string_split(line, chr(9))[1] AS key, {_PERCENT} AS percent FROM population_tsv WHERE line_no <> 0),
q AS (SELECT replace(split_part(key, ',', 1), 'PC_', '') AS band, CASE WHEN contains(key, ',') THEN split_part(key, ',', 2) END AS code,
             CASE WHEN regexp_full_match(percent, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(percent AS DECIMAL(4,2)) END AS pct FROM p),
r AS (
  SELECT 'cases_deaths' AS feed, CASE
      WHEN coalesce(indicator NOT IN ('confirmed cases', 'deaths'), true) THEN 'other_indicator'
      WHEN NOT coalesce(regexp_full_match(daily_count, '[+-]?[0-9]+'), false) OR TRY_CAST(daily_count AS BIGINT) IS NULL THEN 'no_value'
      WHEN {_DATE} IS NULL THEN 'no_date' ELSE 'kept' END AS outcome
  FROM cases_deaths_raw
  UNION ALL
  SELECT 'hospital', CASE
      WHEN coalesce(indicator NOT IN ('Daily hospital occupancy', 'Daily ICU occupancy'), true) THEN 'other_indicator'
      WHEN NOT coalesce(regexp_full_match(value, '[+-]?[0-9]+([.][0-9]+)?'), false) THEN 'no_value'
      WHEN {_DATE} IS NULL THEN 'no_date' ELSE 'kept' END
  FROM hospital_raw
  UNION ALL
  SELECT 'testing', CASE WHEN NOT coalesce(has_week, false) THEN 'no_week' WHEN NOT coalesce(has_country, false) THEN 'no_country'
                         WHEN n > 1 THEN 'repeated' ELSE 'kept' END
  FROM t
  UNION ALL
  SELECT 'population', CASE
      WHEN code IS NULL OR length(code) <> 2 THEN 'other_area'
      WHEN code NOT IN (SELECT country_code_2_digit FROM country_lookup) THEN 'no_country'
      WHEN band NOT IN ('Y0_14', 'Y15_24', 'Y25_49', 'Y50_64', 'Y65_79', 'Y80_MAX') THEN 'other_indicator'
      WHEN pct IS NULL THEN 'no_value' ELSE 'kept' END
  FROM q)
SELECT feed, outcome, count(*) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY feed) AS share FROM r GROUP BY 1, 2
"""
