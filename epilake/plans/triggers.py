"""Window triggers as data: backlog, parent alignment, gating and windowed refresh.

Pipelines ran on daily tumbling windows: the ingest trigger on windows from
00:00:00 and the processing triggers on windows from 00:18:03, each
depending on the ingest window that started 18 minutes 3 seconds earlier.
The trigger history is a table, so these questions are ordinary joins and
aggregates over it and over the feeds' landing times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake import session
from epilake.functions.parsing import parse_iso_day, parse_long
from epilake.operators.serving import (
    MONTH,
    conform_to_table,
    create_serving_tables,
    load_id,
    mark_source,
    read_serving,
    replace_rows,
    serving_source,
    with_contract_reasons,
    with_month,
)
from epilake.operators.windows import align, gate, rerun_backlog, succeeded_windows, tumble
from epilake.plans.cases import CASES, DEATHS, cases_and_deaths, run_load_serving_cases_and_deaths
from epilake.plans.common import landed
from epilake.schemas import SERVING_DATABASE

INGEST_TRIGGER = "ingest_sources_daily"
CHILD_TRIGGERS = ["process_cases_deaths_daily", "process_hospital_daily"]
CHILD_OFFSET = "18 MINUTES 3 SECONDS"


def landing_measures() -> list[Column]:
    """The feed rows of a landing window, and the cases and deaths they carry."""
    count = parse_long("daily_count")
    return [
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("indicator") == F.lit(CASES), count)).alias("cases"),
        F.sum(F.when(F.col("indicator") == F.lit(DEATHS), count)).alias("deaths"),
    ]


def landing_slices(raw: DataFrame, size: str = "1 day") -> DataFrame:
    """Rows landed per window of landing time, with the case and death counts they carry."""
    return tumble(raw, "landed_at", size, landing_measures())


def refresh_released_dates(
    spark: SparkSession, raw: DataFrame, runs: DataFrame, lookup: DataFrame, database: str = SERVING_DATABASE
) -> DataFrame:
    """Rebuild the serving rows of every reported day touched by a newly released landing window.

    Windows applied since the table's last full load are remembered beside it,
    so a run without newly released windows changes nothing. A touched day is
    recomputed from the rows of all released windows; rows of held windows wait
    for their release. Only the months with a touched day are written again.
    Rows that break a column limit are added to
    ``serving_rejects/cases_and_deaths_refresh`` with their reasons. The
    table is returned. While it is written, it has no source: if the refresh is
    cut off, the next one starts from a full load.
    """
    create_serving_tables(spark, database)
    table, applied = f"{database}.cases_and_deaths", f"{database}.refreshed_windows"
    where = session.zone_path(spark, "serving", "refreshed_windows", database)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {applied} (load_id STRING, window_start TIMESTAMP) USING parquet LOCATION '{where}'")
    load = load_id(spark, "cases_and_deaths", database)
    known = spark.table(applied).where(F.col("load_id") == F.lit(load)).select("window_start")
    windows = succeeded_windows(runs, INGEST_TRIGGER).select(F.col("window_start").cast("timestamp"))
    new = session.cut_lineage(windows.join(known, "window_start", "left_anti"))
    if new.isEmpty():
        return read_serving(spark, "cases_and_deaths", database=database)

    released, _ = gate(raw, "landed_at", runs, INGEST_TRIGGER)
    days = released.withColumn("day", parse_iso_day("date"))
    landed_in = F.col("window_start").cast("timestamp")
    touched = session.cut_lineage(
        days.withColumn("window_start", landed_in).join(new, "window_start", "left_semi").select("day").distinct()
    )
    rows = days.join(touched.withColumnRenamed("day", "touched"), F.col("day").eqNullSafe(F.col("touched")), "left_semi")
    rebuilt = cases_and_deaths(rows.drop("window_start", "day"), lookup)
    checked = session.cut_lineage(
        with_contract_reasons(conform_to_table(rebuilt, "cases_and_deaths"), "cases_and_deaths")
    )
    checked.where(F.size("reasons") > 0).write.mode("append").parquet(
        session.zone_path(spark, "serving_rejects", "cases_and_deaths_refresh")
    )
    fresh = checked.where(F.size("reasons") == 0).drop("reasons")
    months = with_month(touched.withColumnRenamed("day", "reported_date"), "cases_and_deaths").select(MONTH).distinct()
    stored = spark.table(table).join(F.broadcast(months), MONTH, "left_semi").drop(MONTH)  # a few numbers: other months aren't read
    kept = stored.join(touched, F.col("reported_date").eqNullSafe(F.col("day")), "left_anti")
    contents = session.cut_lineage(kept.unionByName(fresh))
    source = serving_source(spark, "cases_and_deaths", database) or ""
    mark_source(spark, "cases_and_deaths", "", "", database)
    replace_rows(contents, "cases_and_deaths", database, months)
    new.select(F.lit(load).alias("load_id"), "window_start").write.insertInto(applied)
    mark_source(spark, "cases_and_deaths", source, load, database)
    return read_serving(spark, "cases_and_deaths", database=database)


# ---------------------------------------------------------------------------
# Jobs over the landed tables of one input folder.


def run_aligned_window_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Each daily child trigger window paired with its parent ingest window, with both outcomes."""
    return align(landed(spark, folder, "trigger_runs"), CHILD_TRIGGERS, INGEST_TRIGGER, CHILD_OFFSET)


def run_trigger_rerun_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Trigger windows without a successful run, with attempts, failures and the latest outcome."""
    return rerun_backlog(landed(spark, folder, "trigger_runs"))


def run_upstream_window_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Released feed rows; the held windows with their row counts are written as a side table."""
    released, held = gate(landed(spark, folder, "cases_deaths_raw"), "landed_at",
                          landed(spark, folder, "trigger_runs"), INGEST_TRIGGER)
    held.write.mode("overwrite").parquet(session.zone_path(spark, "gates", "cases_deaths_held"))
    return released


def run_tumbling_window_slices_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and counts per one-day window of landing time, computed in batch."""
    return landing_slices(landed(spark, folder, "cases_deaths_raw"))


def run_cases_deaths_window_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The serving cases and deaths table with the days of newly released landing windows rebuilt.

    The table is loaded first if it doesn't hold this folder's rows.
    """
    if serving_source(spark, "cases_and_deaths") != folder:
        run_load_serving_cases_and_deaths(spark, folder)
    return refresh_released_dates(
        spark, landed(spark, folder, "cases_deaths_raw"), landed(spark, folder, "trigger_runs"),
        landed(spark, folder, "country_lookup"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return.

ALIGNED_WINDOW_OFFSETS_SQL = """
WITH c AS (
  SELECT trigger_name, window_start, bool_or(status = 'Succeeded') AS child_succeeded, count(*) AS runs
  FROM trigger_runs WHERE trigger_name IN ('process_cases_deaths_daily', 'process_hospital_daily') GROUP BY 1, 2),
p AS (SELECT DISTINCT window_start FROM trigger_runs WHERE trigger_name = 'ingest_sources_daily' AND status = 'Succeeded')
SELECT c.trigger_name, c.window_start, c.window_start - INTERVAL '18 minutes 3 seconds' AS parent_window_start,
       p.window_start IS NOT NULL AS parent_succeeded, c.child_succeeded, c.runs
FROM c LEFT JOIN p ON p.window_start = c.window_start - INTERVAL '18 minutes 3 seconds'
"""

TRIGGER_RERUN_BACKLOG_SQL = """
SELECT trigger_name, window_start, max(window_end) AS window_end, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'Failed') AS failed,
       arg_max(struct_pack(s := status, m := message), (run_started_at, run_id)).s AS last_status,
       arg_max(struct_pack(s := status, m := message), (run_started_at, run_id)).m AS last_message
FROM trigger_runs GROUP BY 1, 2 HAVING NOT bool_or(status = 'Succeeded')
"""

UPSTREAM_WINDOW_GATE_SQL = """
SELECT f.*, date_trunc('day', f.landed_at) AS window_start
FROM cases_deaths_raw f
WHERE date_trunc('day', f.landed_at) IN (
  SELECT window_start FROM trigger_runs WHERE trigger_name = 'ingest_sources_daily' AND status = 'Succeeded')
"""

TUMBLING_WINDOW_SLICES_SQL = """
SELECT date_trunc('day', landed_at) AS window_start, date_trunc('day', landed_at) + INTERVAL 1 DAY AS window_end,
       count(*) AS rows,
       sum(CASE WHEN indicator = 'confirmed cases' AND regexp_full_match(daily_count, '[+-]?[0-9]+') THEN TRY_CAST(daily_count AS BIGINT) END)::BIGINT AS cases,
       sum(CASE WHEN indicator = 'deaths' AND regexp_full_match(daily_count, '[+-]?[0-9]+') THEN TRY_CAST(daily_count AS BIGINT) END)::BIGINT AS deaths
FROM cases_deaths_raw GROUP BY 1, 2
"""
