"""The course of an epidemic: its waves, what the latest days will grow to, and hospital occupancy to come.

All jobs first reduce the feed to a few rows a day, so that windows over a
country's whole series stay small whatever the feed holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from epilake.plans.cases import CASES, CASES_AND_DEATHS_SQL, DEATHS, TYPED_CASES_SQL, typed_cases
from epilake.plans.common import landed
from epilake.plans.surveillance import coded_days, daily_occupancy

#: Days after which hardly any report is still missing.
SETTLED = 27
#: Days ahead that beds are planned for, days the forecast is tried on, and days that a country's level is taken from.
AHEAD, TRIED, LEVEL = 14, 90, 56


def epidemic_waves(days: DataFrame) -> DataFrame:
    """Unbroken runs of days whose seven-day level of cases is above the country's mean.

    ``days`` has ``country_code_3_digit``, ``reported_date``, ``cases`` and
    ``deaths``. A country's series runs from its first to its last day with
    cases; days without any count 0. Sums are compared in whole numbers, so
    rounding moves no date.
    """
    code = ["country_code_3_digit"]
    series = days.where("cases is not null").groupBy(*code).agg(
        F.min("reported_date").alias("first"), F.max("reported_date").alias("last"), F.sum("cases").alias("total")
    )
    every_day = series.select(*code, "total", (F.datediff("last", "first") + 1).alias("length"), F.explode(F.sequence("first", "last")).alias("reported_date"))
    in_order = Window.partitionBy(*code).orderBy("reported_date")
    filled = every_day.join(days, [*code, "reported_date"], "left").fillna(0, ["cases", "deaths"])
    levels = filled.withColumn("week", F.sum("cases").over(in_order.rowsBetween(-6, 0)))
    exact = lambda c: F.col(c).cast("decimal(38,0)")
    high = levels.where(exact("week") * F.col("length") > exact("total") * 7)
    # Within a run, the day number grows as fast as the row number.
    runs = high.withColumn("run", F.unix_date("reported_date") - F.row_number().over(in_order)).groupBy(*code, "run").agg(
        F.min("reported_date").alias("start_date"), F.max("reported_date").alias("end_date"),
        F.max(F.struct("week", F.negative(F.unix_date("reported_date")).alias("place"))).alias("peak"),
        F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"),
    )
    return runs.select(
        *code, F.row_number().over(Window.partitionBy(*code).orderBy("start_date")).alias("wave"), "start_date", "end_date",
        F.date_from_unix_date(F.negative("peak.place")).alias("peak_date"), (F.col("peak.week") / 7.0).cast("double").alias("peak_level"), "cases", "deaths",
    )


def recent_days_nowcast(raw: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """For the latest four weeks, the reported totals and what they will grow to once late reports are in.

    How complete a day is at its age is learnt from days that are old enough to
    have all their reports. ``as_of`` is the last day known, by default the
    latest reported day that isn't ahead of its landing; later days and landings
    are left out.
    """
    typed = typed_cases(raw).where(F.col("indicator").isin(CASES, DEATHS) & F.col("reported_date").isNotNull() & F.col("daily_count").isNotNull())
    rows = typed.select("indicator", "reported_date", F.to_date("landed_at").alias("landed"), "daily_count")
    as_of = as_of or rows.where("reported_date <= landed").agg(F.max("reported_date")).first()[0]
    now = F.lit(as_of).cast("date")
    delays = rows.where((F.col("landed") <= now) & (F.col("reported_date") <= now)).groupBy(
        "indicator", "reported_date", F.greatest(F.datediff("landed", "reported_date"), F.lit(0)).alias("delay")
    ).agg(F.sum("daily_count").alias("n"))
    aged = delays.withColumn("age_days", F.datediff(now, F.col("reported_date")))
    by_delay = aged.where((F.col("age_days") >= SETTLED) & (F.col("delay") <= SETTLED)).groupBy("indicator", "delay").agg(F.sum("n").alias("settled"))
    recent = aged.where(F.col("age_days") <= SETTLED).groupBy("indicator", "reported_date", "age_days").agg(F.sum("n").alias("reported_count"))
    arrived = F.sum(F.when(F.col("delay") <= F.col("age_days"), F.col("settled")).otherwise(0))
    learnt = recent.join(by_delay, "indicator", "left").groupBy(*recent.columns).agg(
        F.try_divide(arrived.cast("double"), F.sum("settled").cast("double")).alias("completeness")
    )
    expected = F.when(F.col("completeness") > 0, F.col("reported_count") / F.col("completeness"))
    return learnt.select("indicator", "reported_date", "age_days", "reported_count", "completeness", expected.alias("expected_count"))


def occupancy_forecast(days: DataFrame, ahead: int = AHEAD, tried: int = TRIED) -> DataFrame:
    """Forecast each day's occupancy from what was known ``ahead`` days before, for the last ``tried`` days.

    ``days`` has ``country_code_3_digit``, ``reported_date`` and ``hospital``.
    The forecast lies between the country's latest value at that time and its
    median of the eight weeks before. How near to the latest value it should be
    is learnt from all days before the trial: the share with the least absolute
    error. Where nothing can be learnt, the latest value is the forecast.
    """
    last = days.agg(F.max("reported_date")).first()[0]
    start = F.date_sub(F.lit(last).cast("date"), tried - 1)
    known = Window.partitionBy("country_code_3_digit").orderBy(F.unix_date("reported_date"))
    inputs = days.select(
        "country_code_3_digit", F.col("reported_date").alias("target_date"), F.col("hospital").alias("actual"),
        F.last("hospital").over(known.rangeBetween(Window.unboundedPreceding, -ahead)).alias("latest"),
        F.sort_array(F.collect_list("hospital").over(known.rangeBetween(1 - ahead - LEVEL, -ahead))).alias("before"),
    ).where("latest is not null")
    middle = F.expr("(get(before, cast((size(before) - 1) div 2 as int)) + get(before, cast(size(before) div 2 as int))) / 2.0")
    inputs = inputs.withColumn("level", F.coalesce(middle.cast("double"), F.col("latest").cast("double"))).drop("before")
    forecast = lambda share: F.col("level") + share * (F.col("latest") - F.col("level"))
    shares = F.explode(F.array(*[F.lit(i / 10) for i in range(11)])).alias("share")
    errors = inputs.where(F.col("target_date") < start).select("*", shares).groupBy("share").agg(
        F.avg(F.abs(F.col("actual") - forecast(F.col("share")))).alias("error")
    )
    best = errors.orderBy("error", "share").first()
    return inputs.where(F.col("target_date") >= start).select(
        "country_code_3_digit", "target_date", "actual", "latest", forecast(F.lit(best["share"] if best else 1.0)).alias("forecast")
    )


# ---------------------------------------------------------------------------
# Jobs over the landed tables of one input folder.


def run_epidemic_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's waves of infection, with their peaks and the cases and deaths they brought."""
    return epidemic_waves(coded_days(landed(spark, folder, "cases_deaths_raw"), landed(spark, folder, "country_lookup")))


def run_recent_days_nowcast(spark: SparkSession, folder: str) -> DataFrame:
    """What the latest four weeks' case and death totals will grow to."""
    return recent_days_nowcast(landed(spark, folder, "cases_deaths_raw"))


def run_hospital_occupancy_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Hospital occupancy two weeks ahead, as it would have been forecast over the last 90 days."""
    return occupancy_forecast(daily_occupancy(landed(spark, folder, "hospital_raw"), landed(spark, folder, "country_lookup")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return.

EPIDEMIC_WAVES_SQL = f"""
WITH d AS (SELECT country_code_3_digit AS code, reported_date AS day, sum(cases_count)::BIGINT AS cases, sum(deaths_count)::BIGINT AS deaths
           FROM ({CASES_AND_DEATHS_SQL}) WHERE country_code_3_digit IS NOT NULL AND reported_date IS NOT NULL GROUP BY 1, 2),
s AS (SELECT code, min(day) AS first, max(day) AS last, sum(cases) AS total FROM d WHERE cases IS NOT NULL GROUP BY 1),
e AS (SELECT code, total, last - first + 1 AS length, unnest(generate_series(first, last, INTERVAL 1 DAY))::DATE AS day FROM s),
f AS (SELECT e.*, coalesce(cases, 0) AS cases, coalesce(deaths, 0) AS deaths FROM e LEFT JOIN d USING (code, day)),
l AS (SELECT *, sum(cases) OVER (PARTITION BY code ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS week FROM f),
h AS (SELECT *, day - row_number() OVER (PARTITION BY code ORDER BY day)::INTEGER AS run FROM l WHERE week * length > total * 7)
SELECT code AS country_code_3_digit, (row_number() OVER (PARTITION BY code ORDER BY min(day)))::INTEGER AS wave, min(day) AS start_date,
       max(day) AS end_date, arg_max(day, (week, -epoch(day))) AS peak_date, max(week) / 7.0 AS peak_level, sum(cases)::BIGINT AS cases, sum(deaths)::BIGINT AS deaths
FROM h GROUP BY code, run
"""

RECENT_DAYS_NOWCAST_SQL = f"""
WITH t AS (SELECT indicator, reported_date, landed_at::DATE AS landed, daily_count FROM ({TYPED_CASES_SQL})
           WHERE indicator IN ('confirmed cases', 'deaths') AND reported_date IS NOT NULL AND daily_count IS NOT NULL),
a AS (SELECT max(reported_date) AS as_of FROM t WHERE reported_date <= landed),
r AS (SELECT indicator, reported_date, greatest(landed - reported_date, 0) AS delay, as_of - reported_date AS age, daily_count
      FROM t, a WHERE landed <= as_of AND reported_date <= as_of),
n AS (SELECT indicator, reported_date, age, sum(daily_count) AS reported FROM r WHERE age <= 27 GROUP BY ALL),
c AS (SELECT n.*, (SELECT sum(daily_count) FROM r WHERE r.indicator = n.indicator AND r.age >= 27 AND r.delay <= least(n.age, 27)) AS arrived,
             (SELECT sum(daily_count) FROM r WHERE r.indicator = n.indicator AND r.age >= 27 AND r.delay <= 27) AS settled FROM n),
p AS (SELECT *, CASE WHEN settled <> 0 THEN coalesce(arrived, 0)::DOUBLE / settled END AS completeness FROM c)
SELECT indicator, reported_date, age::INTEGER AS age_days, reported::BIGINT AS reported_count, completeness,
       CASE WHEN completeness > 0 THEN reported / completeness END AS expected_count FROM p
"""
