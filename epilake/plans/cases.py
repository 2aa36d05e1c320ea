"""Daily cases and deaths: the processed table, its serving load and its reports.

The feed is the largest input and one country alone holds about a tenth of
it. The aggregating jobs here first reduce the feed with a grouped aggregate
whose keys include the reporting day (partial aggregation runs in each task before the
shuffle, so a hot country costs no more than its number of distinct days),
and only then applies windows, rollups or rankings to the small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from epilake import session
from epilake.functions.parsing import DECIMAL_PATTERN, parse_iso_day, parse_long, safe_ratio
from epilake.functions.weeks import iso_week_label, iso_week_monday
from epilake.operators.lookups import countries_by, with_country
from epilake.operators.reshape import pivot_sum
from epilake.operators.serving import load_serving, read_serving, rejected_rows, serving_source
from epilake.plans.common import landed, publish_csv

# Indicator labels of the feed and the measure column each one fills.
INDICATORS = {"confirmed cases": "cases_count", "deaths": "deaths_count"}
CASES = "confirmed cases"
DEATHS = "deaths"

KEY = ["country", "country_code_2_digit", "country_code_3_digit", "population", "reported_date", "source"]


def typed_cases(raw: DataFrame) -> DataFrame:
    """The feed's cells typed: counts and population as integers, the date as a day."""
    return raw.select(
        "country",
        "country_code",
        "continent",
        parse_long("population").alias("population"),
        "indicator",
        parse_long("daily_count").alias("daily_count"),
        parse_iso_day("date").alias("reported_date"),
        "rate_14_day",
        "source",
        "landed_file",
        "landed_at",
    )


def lookup_country_code3(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every feed row with both codes from a left match of its code to the three-letter code."""
    return with_country(
        raw, countries_by(lookup, "country_code_3_digit"), on="country_code", key="country_code_3_digit",
        take=["country_code_2_digit", "country_code_3_digit"],
    )


def cases_and_deaths(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per country, codes, population, day and source with summed cases and deaths."""
    typed = typed_cases(raw).select(
        "country", "country_code", "population", "indicator", "daily_count", "reported_date", "source"
    )
    coded = with_country(
        typed, countries_by(lookup, "country_code_3_digit"), on="country_code", key="country_code_3_digit",
        take=["country_code_2_digit", "country_code_3_digit"],
    )
    wide = pivot_sum(coded, KEY, "indicator", "daily_count", INDICATORS)
    return wide.select(
        "country", "country_code_2_digit", "country_code_3_digit", "population",
        "cases_count", "deaths_count", "reported_date", "source",
    )


def daily_totals(raw: DataFrame) -> DataFrame:
    """Per code and day: summed cases, summed deaths and the number of rows of either.

    Rows whose date doesn't parse count under a null day.
    """
    typed = typed_cases(raw)
    is_case = F.col("indicator") == F.lit(CASES)
    is_death = F.col("indicator") == F.lit(DEATHS)
    return typed.groupBy("country_code", "reported_date").agg(
        F.sum(F.when(is_case, F.col("daily_count"))).alias("cases"),
        F.sum(F.when(is_death, F.col("daily_count"))).alias("deaths"),
        F.count(F.when(is_case | is_death, F.lit(1))).alias("rows"),
    )


def weekly_cases_deaths(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Cases and deaths per pair of country codes and ISO week, labelled like the weekly testing table.

    Rows whose date doesn't parse are left out; rows without codes form one
    group per week. Days are summed first, so that the distinct days of a week
    are a plain count.
    """
    typed = typed_cases(raw).where(F.col("reported_date").isNotNull())
    coded = with_country(
        typed, countries_by(lookup, "country_code_3_digit"), on="country_code", key="country_code_3_digit",
        take=["country_code_2_digit", "country_code_3_digit"],
    )
    codes = ["country_code_2_digit", "country_code_3_digit"]
    total = lambda indicator: F.sum(F.when(F.col("indicator") == F.lit(indicator), F.col("daily_count")))
    days = coded.groupBy(*codes, "reported_date").agg(total(CASES).alias("cases"), total(DEATHS).alias("deaths"))
    monday = iso_week_monday(F.col("reported_date"))
    return days.groupBy(
        *codes, iso_week_label(F.col("reported_date")).alias("year_week"), monday.alias("week_start_date")
    ).agg(
        F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"), F.count("*").alias("days_reported")
    ).select(
        *codes, "year_week", "week_start_date", F.date_add("week_start_date", 6).alias("week_end_date"),
        "cases", "deaths", "days_reported",
    )


# A report is identified by these keys; later landings revise earlier ones.
REPORT_KEYS = ["country_code", "reported_date", "indicator", "source"]


def report_rows(raw: DataFrame) -> DataFrame:
    """The feed keyed for revision handling: report keys, country, count text and landing columns."""
    return raw.select(
        "country_code", parse_iso_day("date").alias("reported_date"), "indicator", "source", "country",
        F.col("daily_count").alias("daily_count_text"), "landed_file", "landed_at",
    )


def revision_effect(raw: DataFrame) -> DataFrame:
    """Per code, month and indicator: the total over every feed row beside the total over latest reports only.

    Repeated and revised rows all count in the processed table; ``excess`` is
    how much they add over keeping only each report's latest landing. One
    pass: rows are first reduced per report key (row count, total and the
    latest landing's count), then the keys are summed per month.
    """
    rows = report_rows(raw).where(F.col("reported_date").isNotNull())
    order = F.struct("landed_at", "daily_count_text", "landed_file", "country")
    per_report = rows.repartition(*REPORT_KEYS).groupBy(*REPORT_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(parse_long("daily_count_text")).alias("reported_total"),
        F.max_by(F.col("daily_count_text"), order).alias("latest_text"),
    )
    monthly = per_report.groupBy(
        "country_code", F.trunc("reported_date", "month").alias("month"), "indicator"
    ).agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("reports"),
        F.sum("reported_total").alias("reported_total"),
        F.sum(parse_long("latest_text")).alias("latest_total"),
    )
    return monthly.select(
        "country_code", "month", "indicator", "rows", "reports", "reported_total", "latest_total",
        (F.col("reported_total") - F.col("latest_total")).alias("excess"),
    )


def _day_number(c: str = "reported_date"):
    return F.unix_date(F.col(c))


def rolling_7_day_average(raw: DataFrame) -> DataFrame:
    """Trailing seven-day average of daily cases and deaths per code, missing days counting 0."""
    days = daily_totals(raw).where(F.col("reported_date").isNotNull())
    w = Window.partitionBy("country_code").orderBy(_day_number()).rangeBetween(-6, 0)
    return days.select(
        "country_code", "reported_date",
        (F.sum(F.coalesce("cases", F.lit(0))).over(w) / 7.0).alias("avg_cases_7d"),
        (F.sum(F.coalesce("deaths", F.lit(0))).over(w) / 7.0).alias("avg_deaths_7d"),
    )


def cumulative_totals(raw: DataFrame) -> DataFrame:
    """Running totals of cases and deaths per code in date order; corrections lower them."""
    days = daily_totals(raw).where(F.col("reported_date").isNotNull())
    w = Window.partitionBy("country_code").orderBy("reported_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "country_code", "reported_date",
        F.sum(F.coalesce("cases", F.lit(0))).over(w).alias("cumulative_cases"),
        F.sum(F.coalesce("deaths", F.lit(0))).over(w).alias("cumulative_deaths"),
    )


def monthly_by_country(raw: DataFrame) -> DataFrame:
    """Totals, extremes and report counts per code, month and indicator."""
    typed = typed_cases(raw).where(
        F.col("reported_date").isNotNull() & F.col("indicator").isin(CASES, DEATHS)
    )
    return typed.groupBy(
        "country_code", F.trunc("reported_date", "month").alias("month"), "indicator"
    ).agg(
        F.sum("daily_count").alias("total"),
        F.min("daily_count").alias("min_daily"),
        F.max("daily_count").alias("max_daily"),
        F.count("daily_count").alias("reports"),
    )


def distinct_sources(raw: DataFrame, lg_k: int = 12) -> DataFrame:
    """Approximate distinct sources and exact rows per code and month.

    Each task builds a mergeable HLL sketch per group (2^``lg_k`` buckets,
    about 1.6% standard error at the default); small groups stay in the
    sketch's exact list mode, so a handful of sources is counted exactly.
    """
    typed = typed_cases(raw).where(F.col("reported_date").isNotNull())
    return typed.groupBy("country_code", F.trunc("reported_date", "month").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("source", lg_k)).alias("sources"),
        F.count(F.lit(1)).alias("rows"),
    )


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Rows per landing month and lateness band, with the greatest lateness in days."""
    typed = typed_cases(raw).where(F.col("reported_date").isNotNull())
    landed_day = F.to_date("landed_at")
    late = F.datediff(landed_day, F.col("reported_date"))
    band = (
        F.when(late < 0, "before_date")
        .when(late <= 2, "0-2")
        .when(late <= 13, "3-13")
        .when(late <= 59, "14-59")
        .otherwise("60+")
    )
    return (
        typed.select(F.trunc(landed_day, "month").alias("landing_month"), band.alias("band"), late.alias("late"))
        .groupBy("landing_month", "band")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("late").cast("int").alias("max_days_late"))
    )


def rate_14_day_check(raw: DataFrame) -> DataFrame:
    """The 14-day count per 100,000 recomputed per code, indicator and day, beside the delivered rate.

    One pass over the feed: every row joins its (code, indicator, day)
    group, carrying the population maximum, while totals and delivered rates
    only take rows with a parsed day and count. The code's population is the
    maximum over its groups (a window over at most a few thousand groups
    per code). Groups without such rows are dropped afterwards.
    """
    typed = typed_cases(raw)
    rate = F.when(F.col("rate_14_day").rlike(DECIMAL_PATTERN), F.col("rate_14_day").try_cast("double"))
    valid = F.col("reported_date").isNotNull() & F.col("daily_count").isNotNull()
    groups = typed.groupBy("country_code", "indicator", "reported_date").agg(
        F.sum(F.when(valid, F.col("daily_count"))).alias("total"),
        F.max(F.when(valid, rate)).alias("delivered_rate"),
        F.max("population").alias("group_population"),
        F.max(valid.cast("int")).alias("has_count"),
    )
    per_code = Window.partitionBy("country_code")
    days = Window.partitionBy("country_code", "indicator").orderBy(_day_number()).rangeBetween(-13, 0)
    return (
        groups.withColumn("code_population", F.max("group_population").over(per_code))
        .where(F.col("has_count") == 1)
        .select(
            "country_code", "indicator", "reported_date",
            (100000.0 * safe_ratio(F.sum("total").over(days), F.col("code_population"))).alias("recomputed_rate"),
            "delivered_rate",
        )
    )


def coded_totals(raw: DataFrame, lookup: DataFrame, period: str, unit: str) -> DataFrame:
    """Cases, deaths and greatest population per looked-up code and ``unit`` ('year', 'month') of the reported day.

    Equals summing the processed table, but the feed is reduced to codes and
    periods in its only shuffle, before the lookup is joined. Codes without a
    match come together under NULL; rows without a valid date are left out.
    """
    typed = typed_cases(raw).where(F.col("reported_date").isNotNull())
    total = lambda indicator: F.sum(F.when(F.col("indicator") == F.lit(indicator), F.col("daily_count")))
    sums = typed.groupBy("country_code", F.trunc("reported_date", unit).alias(period)).agg(
        total(CASES).alias("cases"), total(DEATHS).alias("deaths"), F.max("population").alias("population")
    )
    coded = with_country(
        sums, countries_by(lookup, "country_code_3_digit"), on="country_code", key="country_code_3_digit", take=["country_code_3_digit"]
    )
    return coded.groupBy("country_code_3_digit", period).agg(
        F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"), F.max("population").alias("population")
    )


def continent_rollup(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Yearly totals per continent and code, with continent subtotals and a total per year.

    Lookup rows that share a code but not a continent count as the least
    continent, so no total holds a row twice.
    """
    continents = lookup.groupBy("country_code_3_digit").agg(F.min("continent").alias("continent"))
    base = with_country(
        coded_totals(raw, lookup, "first_day", "year"), continents,
        on="country_code_3_digit", key="country_code_3_digit", take=["continent"],
    )
    rolled = base.withColumn("year", F.year("first_day")).rollup("year", "continent", "country_code_3_digit").agg(
        F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, "country").when(F.col("gid") == 1, "continent").otherwise("all")
    return rolled.where(F.col("gid") < 7).select(
        "year", "continent", "country_code_3_digit", level.alias("level"), "cases", "deaths"
    )


def top_cases_per_100k(raw: DataFrame, lookup: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` codes with most cases per 100,000 people in each month, from rows with a population."""
    peopled = raw.where(parse_long("population") > 0)
    monthly = (
        coded_totals(peopled, lookup, "month", "month")
        .where(F.col("country_code_3_digit").isNotNull() & F.col("cases").isNotNull())
        .withColumn("cases_per_100k", 100000.0 * F.col("cases") / F.col("population"))
    )
    w = Window.partitionBy("month").orderBy(F.desc("cases_per_100k"), F.asc("country_code_3_digit"))
    return (
        monthly.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("month", F.col("rank").cast("int").alias("rank"), "country_code_3_digit", "cases",
                "population", "cases_per_100k")
    )


def case_mortality_trend(cases: DataFrame) -> DataFrame:
    """Global daily totals of cases and deaths with deaths per case."""
    g = cases.where(F.col("reported_date").isNotNull()).groupBy("reported_date").agg(
        F.sum("cases_count").alias("total_cases"), F.sum("deaths_count").alias("total_deaths")
    )
    return g.select(
        "reported_date", "total_cases", "total_deaths",
        safe_ratio(F.col("total_deaths"), F.col("total_cases")).alias("deaths_per_case"),
    )


def deaths_vs_elderly(raw: DataFrame, by_age: DataFrame, lookup: DataFrame) -> DataFrame:
    """Yearly deaths per 100,000 per code beside the share aged 65 and over; codes without age bands keep their rate."""
    yearly = coded_totals(raw, lookup, "first_day", "year").where(F.col("country_code_3_digit").isNotNull()).select(
        "country_code_3_digit", F.year("first_day").alias("year"), "deaths"
    )
    countries = countries_by(lookup, "country_code_3_digit")
    ages = by_age.select("country_code_2_digit", "age_group_65_79", "age_group_80_max").distinct()
    joined = yearly.join(countries, "country_code_3_digit", "left").join(ages, "country_code_2_digit", "left")
    return joined.select(
        "country_code_3_digit", "year", "deaths",
        (100000.0 * safe_ratio(F.col("deaths"), F.col("population"))).alias("deaths_per_100k"),
        (F.col("age_group_65_79") + F.col("age_group_80_max")).cast("decimal(15,2)").alias("share_65_plus"),
    )


# ---------------------------------------------------------------------------
# Jobs over the landed tables of one input folder.


def _cases_from(spark: SparkSession, folder: str) -> DataFrame:
    return cases_and_deaths(landed(spark, folder, "cases_deaths_raw"), landed(spark, folder, "country_lookup"))


def run_cases_and_deaths(spark: SparkSession, folder: str) -> DataFrame:
    """The cases and deaths job: compute, replace the processed folder, return the rows."""
    return publish_csv(_cases_from(spark, folder), session.zone_path(spark, "processed", "cases_deaths"))


def run_lookup_country_code3(spark: SparkSession, folder: str) -> DataFrame:
    """Every cases and deaths row with both country codes from its three-letter code, unmatched rows kept."""
    return lookup_country_code3(landed(spark, folder, "cases_deaths_raw"), landed(spark, folder, "country_lookup"))


def run_load_serving_cases_and_deaths(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the serving cases_and_deaths table with this run's rows."""
    return load_serving(spark, _cases_from(spark, folder), "cases_and_deaths", source=folder)


def run_serving_contract_check_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Processed cases and deaths rows that would break a serving column limit, with the reasons."""
    cols = ["country", "country_code_2_digit", "country_code_3_digit", "population", "reported_date", "source"]
    return rejected_rows(_cases_from(spark, folder), "cases_and_deaths", cols)


def run_report_case_mortality_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Executive trend page, read from the serving table; it is loaded first if it doesn't hold this folder's rows."""
    if serving_source(spark, "cases_and_deaths") != folder:
        run_load_serving_cases_and_deaths(spark, folder)
    return session.cut_lineage(case_mortality_trend(read_serving(spark, "cases_and_deaths")))


def run_cases_deaths_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly case and death totals per country, to set beside the weekly tests."""
    return weekly_cases_deaths(landed(spark, folder, "cases_deaths_raw"), landed(spark, folder, "country_lookup"))


def run_cases_deaths_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily case and death totals per country code and parsed day (the batch form of the stream)."""
    return daily_totals(landed(spark, folder, "cases_deaths_raw"))


def run_cases_rolling_7_day_average(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-day averages of daily cases and deaths per country code."""
    return rolling_7_day_average(landed(spark, folder, "cases_deaths_raw"))


def run_cumulative_cases_deaths(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals of cases and deaths per country code in date order."""
    return cumulative_totals(landed(spark, folder, "cases_deaths_raw"))


def run_monthly_cases_deaths_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Totals, extremes and report counts per country code, month and indicator."""
    return monthly_by_country(landed(spark, folder, "cases_deaths_raw"))


def run_approx_distinct_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct reporting sources and exact rows per country code and month."""
    return distinct_sources(landed(spark, folder, "cases_deaths_raw"))


def run_late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per landing month and lateness band, with the greatest lateness."""
    return late_arrivals(landed(spark, folder, "cases_deaths_raw"))


def run_rate_14_day_check(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputed 14-day counts per 100,000 beside the delivered rate."""
    return rate_14_day_check(landed(spark, folder, "cases_deaths_raw"))


def run_revision_effect(spark: SparkSession, folder: str) -> DataFrame:
    """How much repeated and revised rows add over the latest reports, per code, month and indicator."""
    return revision_effect(landed(spark, folder, "cases_deaths_raw"))


def run_cases_deaths_continent_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly totals per continent and country code, with continent subtotals and yearly totals."""
    return continent_rollup(landed(spark, folder, "cases_deaths_raw"), landed(spark, folder, "country_lookup"))


def run_top_countries_cases_per_100k(spark: SparkSession, folder: str) -> DataFrame:
    """The ten country codes with most cases per 100,000 people in each month."""
    return top_cases_per_100k(landed(spark, folder, "cases_deaths_raw"), landed(spark, folder, "country_lookup"))


def run_deaths_vs_elderly_share(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly deaths per 100,000 per country code beside its share aged 65 and over."""
    from epilake.plans.population import population_by_age

    by_age = population_by_age(
        landed(spark, folder, "population_tsv"), landed(spark, folder, "country_lookup"), ordered=False
    )
    return deaths_vs_elderly(landed(spark, folder, "cases_deaths_raw"), by_age, landed(spark, folder, "country_lookup"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return.

_LONG = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"
_DAY = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END"

TYPED_CASES_SQL = f"""
SELECT country, country_code, continent, {_LONG.format(c='population')} AS population, indicator,
       {_LONG.format(c='daily_count')} AS daily_count, {_DAY.format(c='date')} AS reported_date,
       rate_14_day, source, landed_file, landed_at
FROM cases_deaths_raw
"""

CASES_AND_DEATHS_SQL = f"""
WITH t AS ({TYPED_CASES_SQL}),
c AS (SELECT country_code_3_digit, min(country_code_2_digit) AS country_code_2_digit FROM country_lookup GROUP BY 1)
SELECT t.country, c.country_code_2_digit, c.country_code_3_digit, t.population,
       sum(CASE WHEN t.indicator = 'confirmed cases' THEN t.daily_count END)::BIGINT AS cases_count,
       sum(CASE WHEN t.indicator = 'deaths' THEN t.daily_count END)::BIGINT AS deaths_count,
       t.reported_date, t.source
FROM t LEFT JOIN c ON t.country_code = c.country_code_3_digit
GROUP BY t.country, c.country_code_2_digit, c.country_code_3_digit, t.population, t.reported_date, t.source
"""

LOOKUP_COUNTRY_CODE3_SQL = """
WITH c AS (SELECT country_code_3_digit, min(country_code_2_digit) AS country_code_2_digit FROM country_lookup GROUP BY 1)
SELECT t.*, c.country_code_2_digit, c.country_code_3_digit
FROM cases_deaths_raw t LEFT JOIN c ON t.country_code = c.country_code_3_digit
"""

DAILY_TOTALS_SQL = f"""
SELECT country_code, reported_date,
       sum(CASE WHEN indicator = 'confirmed cases' THEN daily_count END)::BIGINT AS cases,
       sum(CASE WHEN indicator = 'deaths' THEN daily_count END)::BIGINT AS deaths,
       count(*) FILTER (WHERE indicator IN ('confirmed cases', 'deaths')) AS rows
FROM ({TYPED_CASES_SQL})
GROUP BY 1, 2
"""

CASES_DEATHS_WEEKLY_SQL = f"""
SELECT country_code_2_digit, country_code_3_digit, strftime(reported_date, '%G-W%V') AS year_week,
       date_trunc('week', reported_date)::DATE AS week_start_date, (date_trunc('week', reported_date) + INTERVAL 6 DAY)::DATE,
       sum(cases_count)::BIGINT, sum(deaths_count)::BIGINT, count(DISTINCT reported_date)
FROM ({CASES_AND_DEATHS_SQL}) WHERE reported_date IS NOT NULL GROUP BY 1, 2, 3, 4, 5
"""

CASES_ROLLING_7_DAY_AVERAGE_SQL = f"""
WITH d AS (SELECT * FROM ({DAILY_TOTALS_SQL}) WHERE reported_date IS NOT NULL)
SELECT a.country_code, a.reported_date,
       sum(coalesce(b.cases, 0)) / 7.0 AS avg_cases_7d, sum(coalesce(b.deaths, 0)) / 7.0 AS avg_deaths_7d
FROM d a JOIN d b ON a.country_code IS NOT DISTINCT FROM b.country_code
 AND b.reported_date BETWEEN a.reported_date - 6 AND a.reported_date
GROUP BY 1, 2
"""

CUMULATIVE_CASES_DEATHS_SQL = f"""
SELECT country_code, reported_date,
       sum(coalesce(cases, 0)) OVER w AS cumulative_cases, sum(coalesce(deaths, 0)) OVER w AS cumulative_deaths
FROM ({DAILY_TOTALS_SQL}) WHERE reported_date IS NOT NULL
WINDOW w AS (PARTITION BY country_code ORDER BY reported_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

MONTHLY_CASES_DEATHS_BY_COUNTRY_SQL = f"""
SELECT country_code, date_trunc('month', reported_date)::DATE AS month, indicator,
       sum(daily_count)::BIGINT AS total, min(daily_count) AS min_daily, max(daily_count) AS max_daily,
       count(daily_count) AS reports
FROM ({TYPED_CASES_SQL})
WHERE reported_date IS NOT NULL AND indicator IN ('confirmed cases', 'deaths')
GROUP BY 1, 2, 3
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH t AS (SELECT date_trunc('month', landed_at::DATE)::DATE AS landing_month,
                  (landed_at::DATE - reported_date) AS late
           FROM ({TYPED_CASES_SQL}) WHERE reported_date IS NOT NULL)
SELECT landing_month,
       CASE WHEN late < 0 THEN 'before_date' WHEN late <= 2 THEN '0-2' WHEN late <= 13 THEN '3-13'
            WHEN late <= 59 THEN '14-59' ELSE '60+' END AS band,
       count(*) AS rows, max(late)::INTEGER AS max_days_late
FROM t GROUP BY 1, 2
"""

RATE_14_DAY_CHECK_SQL = f"""
WITH t AS ({TYPED_CASES_SQL}),
d AS (SELECT country_code, indicator, reported_date, sum(daily_count) AS total,
             max(CASE WHEN regexp_full_match(rate_14_day, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                      THEN TRY_CAST(rate_14_day AS DOUBLE) END) AS delivered_rate
      FROM t WHERE reported_date IS NOT NULL AND daily_count IS NOT NULL GROUP BY 1, 2, 3),
p AS (SELECT country_code, max(population) AS pop FROM t GROUP BY 1)
SELECT a.country_code, a.indicator, a.reported_date,
       CASE WHEN p.pop <> 0 THEN 100000.0 * (SELECT sum(b.total) FROM d b
            WHERE b.country_code IS NOT DISTINCT FROM a.country_code AND b.indicator IS NOT DISTINCT FROM a.indicator
              AND b.reported_date BETWEEN a.reported_date - 13 AND a.reported_date) / p.pop END AS recomputed_rate,
       a.delivered_rate
FROM d a LEFT JOIN p ON a.country_code IS NOT DISTINCT FROM p.country_code
"""

SERVING_CONTRACT_CHECK_CASES_SQL = f"""
WITH r AS (
  SELECT *, list_filter([
      CASE WHEN length(country) > 100 THEN 'country_too_long' END,
      CASE WHEN length(country_code_2_digit) > 2 THEN 'code2_too_long' END,
      CASE WHEN length(country_code_3_digit) > 3 THEN 'code3_too_long' END,
      CASE WHEN length(source) > 500 THEN 'source_too_long' END], lambda x: x IS NOT NULL) AS reasons
  FROM ({CASES_AND_DEATHS_SQL}))
SELECT country, country_code_2_digit, country_code_3_digit, population, reported_date, source, reasons
FROM r WHERE len(reasons) > 0
"""

LOAD_SERVING_CASES_AND_DEATHS_SQL = f"""
SELECT * FROM ({CASES_AND_DEATHS_SQL})
WHERE coalesce(length(country) <= 100, true) AND coalesce(length(country_code_2_digit) <= 2, true)
  AND coalesce(length(country_code_3_digit) <= 3, true) AND coalesce(length(source) <= 500, true)
"""

REPORT_CASE_MORTALITY_TREND_SQL = f"""
SELECT reported_date, sum(cases_count)::BIGINT AS total_cases, sum(deaths_count)::BIGINT AS total_deaths,
       CASE WHEN sum(cases_count) <> 0 THEN sum(deaths_count)::DOUBLE / sum(cases_count) END AS deaths_per_case
FROM ({LOAD_SERVING_CASES_AND_DEATHS_SQL}) WHERE reported_date IS NOT NULL GROUP BY 1
"""

CASES_DEATHS_CONTINENT_ROLLUP_SQL = f"""
WITH c AS (SELECT country_code_3_digit AS code3, min(continent) AS continent FROM country_lookup GROUP BY 1),
r AS (SELECT year(reported_date)::INTEGER AS year, c.continent, cd.country_code_3_digit, cases_count, deaths_count
      FROM ({CASES_AND_DEATHS_SQL}) cd LEFT JOIN c ON cd.country_code_3_digit = c.code3
      WHERE reported_date IS NOT NULL)
SELECT year, continent, country_code_3_digit,
       CASE grouping(year, continent, country_code_3_digit) WHEN 0 THEN 'country' WHEN 1 THEN 'continent' ELSE 'all' END AS level,
       sum(cases_count)::BIGINT AS cases, sum(deaths_count)::BIGINT AS deaths
FROM r GROUP BY GROUPING SETS ((year, continent, country_code_3_digit), (year, continent), (year))
"""

TOP_COUNTRIES_CASES_PER_100K_SQL = f"""
WITH m AS (
  SELECT date_trunc('month', reported_date)::DATE AS month, country_code_3_digit,
         sum(cases_count)::BIGINT AS cases, max(population) AS population
  FROM ({CASES_AND_DEATHS_SQL})
  WHERE country_code_3_digit IS NOT NULL AND population > 0 AND reported_date IS NOT NULL
  GROUP BY 1, 2 HAVING sum(cases_count) IS NOT NULL),
r AS (SELECT *, 100000.0 * cases / population AS cases_per_100k FROM m)
SELECT month, rank::INTEGER AS rank, country_code_3_digit, cases, population, cases_per_100k FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY cases_per_100k DESC, country_code_3_digit) AS rank FROM r)
WHERE rank <= 10
"""


def _deaths_vs_elderly_sql() -> str:
    from epilake.plans.population import POPULATION_BY_AGE_SQL

    return f"""
WITH cd AS ({CASES_AND_DEATHS_SQL}),
y AS (SELECT country_code_3_digit, year(reported_date)::INTEGER AS year, sum(deaths_count)::BIGINT AS deaths
      FROM cd WHERE country_code_3_digit IS NOT NULL AND reported_date IS NOT NULL GROUP BY 1, 2),
g AS (SELECT DISTINCT country_code_2_digit AS code2, age_group_65_79, age_group_80_max FROM ({POPULATION_BY_AGE_SQL})),
p AS (SELECT *, row_number() OVER (PARTITION BY country_code_3_digit
                                   ORDER BY country_code_2_digit NULLS LAST, population NULLS LAST) AS n FROM country_lookup),
a AS (SELECT country_code_3_digit AS code3, age_group_65_79, age_group_80_max,
             CASE WHEN regexp_full_match(trim(population), '[0-9]+') THEN trim(population)::BIGINT END AS population
      FROM p LEFT JOIN g ON p.country_code_2_digit = g.code2 WHERE n = 1)
SELECT y.country_code_3_digit, y.year, y.deaths,
       CASE WHEN a.population <> 0 THEN 100000.0 * y.deaths / a.population END AS deaths_per_100k,
       (a.age_group_65_79 + a.age_group_80_max)::DECIMAL(15,2) AS share_65_plus
FROM y LEFT JOIN a ON y.country_code_3_digit = a.code3
"""


DEATHS_VS_ELDERLY_SHARE_SQL = _deaths_vs_elderly_sql()

REVISION_EFFECT_SQL = f"""
WITH t AS ({TYPED_CASES_SQL}),
e AS (SELECT country_code, date_trunc('month', reported_date)::DATE AS month, indicator,
             sum(daily_count)::BIGINT AS reported_total, count(*) AS rows
      FROM t WHERE reported_date IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT country_code, reported_date, indicator, daily_count AS text, row_number() OVER (
        PARTITION BY country_code, reported_date, indicator, source
        ORDER BY landed_at DESC NULLS LAST, daily_count DESC NULLS LAST, landed_file DESC NULLS LAST,
                 country DESC NULLS LAST) AS n
      FROM (SELECT country_code, {_DAY.format(c='date')} AS reported_date, indicator, source, country, daily_count,
                   landed_file, landed_at FROM cases_deaths_raw)
      WHERE reported_date IS NOT NULL),
k AS (SELECT country_code, date_trunc('month', reported_date)::DATE AS month, indicator,
             sum({_LONG.format(c='text')})::BIGINT AS latest_total, count(*) AS reports
      FROM r WHERE n = 1 GROUP BY 1, 2, 3)
SELECT e.country_code, e.month, e.indicator, e.rows, k.reports, e.reported_total, k.latest_total,
       e.reported_total - k.latest_total AS excess
FROM e JOIN k ON e.country_code IS NOT DISTINCT FROM k.country_code AND e.month = k.month
 AND e.indicator IS NOT DISTINCT FROM k.indicator
"""
