"""Questions that need several processed tables at once: cases and deaths, hospital occupancy and testing.

Each table is first reduced to country and week or country and day, a few
hundred thousand rows whatever the feeds hold, and only then joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.functions.parsing import safe_ratio
from epilake.functions.weeks import iso_week_label
from epilake.operators.lookups import countries_by
from epilake.plans.cases import CASES_AND_DEATHS_SQL, daily_totals, weekly_cases_deaths
from epilake.plans.common import landed
from epilake.plans.hospital import HOSPITAL_ADMISSIONS_DAILY_SQL, hospital_daily
from epilake.plans.testing import TESTING_WEEKLY_SQL, testing_surveillance, testing_weekly

#: Greatest number of days that hospital occupancy is looked for behind the cases.
MAX_LAG = 28


def country_weeks(weekly_cases: DataFrame, hospital: DataFrame, surveillance: DataFrame) -> DataFrame:
    """One row per two-letter code and ISO week with what any of the three tables says about it.

    A week that only one table has keeps nulls for the others. Positivity is
    given as the testing feed has it and against the reported cases.
    """
    keys = ["country_code_2_digit", "year_week"]
    cases = weekly_cases.where("country_code_2_digit is not null").groupBy(*keys).agg(
        F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths")
    )
    days = hospital.where("country_code_2_digit is not null and reported_date is not null").groupBy(
        "country_code_2_digit", "reported_date"
    ).agg(F.sum("hospital_occupancy_count").alias("hospital"), F.sum("icu_occupancy_count").alias("icu"))
    beds = days.groupBy("country_code_2_digit", iso_week_label(F.col("reported_date")).alias("year_week")).agg(
        F.avg("hospital").alias("avg_hospital"), F.avg("icu").alias("avg_icu")
    )
    tests = surveillance.select(*keys, F.col("new_cases").alias("testing_cases"), "tests_done", "positivity_pct")
    joined = cases.join(beds, keys, "full_outer").join(tests, keys, "full_outer")
    return joined.select(
        *keys, "cases", "deaths", "avg_hospital", "avg_icu", "testing_cases", "tests_done", "positivity_pct",
        (100.0 * safe_ratio(F.col("cases"), F.col("tests_done"))).alias("reported_positivity_pct"),
    )


def lead_time(cases: DataFrame, occupancy: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """Correlation of each country's daily cases with its occupancy 0 to ``max_lag`` days later.

    Both tables have a three-letter code, ``reported_date`` and a value for each
    day that has one. The correlation is null where either side never changes.
    """
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_days")
    led = cases.select("country_code_3_digit", "reported_date", F.col("cases").cast("double").alias("x"), lags)
    later = occupancy.select("country_code_3_digit", "reported_date", F.col("hospital").cast("double").alias("y"))
    shifted = led.withColumn("reported_date", F.date_add("reported_date", F.col("lag_days")))
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlation = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))
    return shifted.join(later, ["country_code_3_digit", "reported_date"]).groupBy("country_code_3_digit", "lag_days").agg(
        F.count("*").alias("pairs"), F.when(varies, bounded).alias("correlation")
    )


def coded_days(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Reported cases and deaths per known three-letter code and day."""
    known = countries_by(lookup, "country_code_3_digit").select(F.col("country_code_3_digit").alias("country_code"))
    totals = daily_totals(raw).where("reported_date is not null").join(known, "country_code")
    return totals.select(F.col("country_code").alias("country_code_3_digit"), "reported_date", "cases", "deaths")


def daily_occupancy(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Occupied hospital beds per three-letter code and day, for days that have a value."""
    known = hospital_daily(raw, lookup).where("country_code_3_digit is not null and reported_date is not null")
    return known.groupBy("country_code_3_digit", "reported_date").agg(
        F.sum("hospital_occupancy_count").alias("hospital")
    ).where("hospital is not null")


# ---------------------------------------------------------------------------
# Jobs over the landed tables of one input folder.


def run_country_week_surveillance(spark: SparkSession, folder: str) -> DataFrame:
    """Cases, deaths, hospital and ICU occupancy, tests and positivity side by side per country and ISO week."""
    lookup = landed(spark, folder, "country_lookup")
    weekly = testing_weekly(landed(spark, folder, "testing_raw"), landed(spark, folder, "calendar_lookup"), lookup)
    return country_weeks(
        weekly_cases_deaths(landed(spark, folder, "cases_deaths_raw"), lookup),
        hospital_daily(landed(spark, folder, "hospital_raw"), lookup), testing_surveillance(weekly),
    )


def run_cases_hospital_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """How many days reported cases run ahead of hospital occupancy, as a correlation for each lag."""
    lookup = landed(spark, folder, "country_lookup")
    return lead_time(
        coded_days(landed(spark, folder, "cases_deaths_raw"), lookup).where("cases is not null"),
        daily_occupancy(landed(spark, folder, "hospital_raw"), lookup),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return.

COUNTRY_WEEK_SURVEILLANCE_SQL = f"""
WITH c AS (SELECT country_code_2_digit AS code, strftime(reported_date, '%G-W%V') AS week,
                  sum(cases_count)::BIGINT AS cases, sum(deaths_count)::BIGINT AS deaths
           FROM ({CASES_AND_DEATHS_SQL}) WHERE country_code_2_digit IS NOT NULL AND reported_date IS NOT NULL GROUP BY 1, 2),
d AS (SELECT country_code_2_digit AS code, reported_date, sum(hospital_occupancy_count) AS hospital, sum(icu_occupancy_count) AS icu
      FROM ({HOSPITAL_ADMISSIONS_DAILY_SQL}) WHERE country_code_2_digit IS NOT NULL AND reported_date IS NOT NULL GROUP BY 1, 2),
h AS (SELECT code, strftime(reported_date, '%G-W%V') AS week, avg(hospital) AS avg_hospital, avg(icu) AS avg_icu FROM d GROUP BY 1, 2),
t AS (SELECT country_code_2_digit AS code, year_week AS week, sum(new_cases)::BIGINT AS testing_cases, sum(tests_done)::BIGINT AS tests_done
      FROM ({TESTING_WEEKLY_SQL}) GROUP BY 1, 2),
k AS (SELECT code, week FROM c UNION SELECT code, week FROM h UNION SELECT code, week FROM t)
SELECT code AS country_code_2_digit, week AS year_week, cases, deaths, avg_hospital, avg_icu, testing_cases, tests_done,
       CASE WHEN tests_done <> 0 THEN 100.0 * testing_cases / tests_done END AS positivity_pct,
       CASE WHEN tests_done <> 0 THEN 100.0 * cases / tests_done END AS reported_positivity_pct
FROM k LEFT JOIN c USING (code, week) LEFT JOIN h USING (code, week) LEFT JOIN t USING (code, week)
"""

CASES_HOSPITAL_LEAD_TIME_SQL = f"""
WITH c AS (SELECT country_code_3_digit AS code, reported_date AS day, sum(cases_count)::DOUBLE AS x
           FROM ({CASES_AND_DEATHS_SQL}) GROUP BY 1, 2 HAVING sum(cases_count) IS NOT NULL),
h AS (SELECT country_code_3_digit AS code, reported_date AS day, sum(hospital_occupancy_count)::DOUBLE AS y
      FROM ({HOSPITAL_ADMISSIONS_DAILY_SQL}) GROUP BY 1, 2 HAVING sum(hospital_occupancy_count) IS NOT NULL)
SELECT c.code AS country_code_3_digit, lag_days::INTEGER AS lag_days, count(*) AS pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM c CROSS JOIN generate_series(0, 28) AS l(lag_days) JOIN h ON h.code = c.code AND h.day = c.day + lag_days::INTEGER
GROUP BY 1, 2
"""
