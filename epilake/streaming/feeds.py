"""Structured Streaming jobs over the landed feeds.

Feeds land as files; each job reads its landing folder as a file stream
(oldest files first), keeps its progress in a checkpoint folder and runs
until no new file remains (``availableNow``), so it can be scheduled like a
batch job and restarted at any point without losing or repeating rows.

Results that change as rows arrive (running totals, latest values, first
sightings) are streaming aggregates. Spark keeps their groups in its state
store, which moves on only when a micro-batch is committed, and the current
table is read from there. Sums, greatest and least values don't depend on the
order of rows, so late files and restarts end in the same table. Results that
only grow (appended files) use Spark's exactly-once file sink.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epilake import session
from epilake.functions.parsing import parse_long
from epilake.functions.times import to_wall_clock
from epilake.operators.windows import window_start
from epilake.plans.cases import REPORT_KEYS, daily_totals, report_rows
from epilake.plans.hospital import DAILY_KEY, occupancy_sums, with_codes
from epilake.plans.population import BAND_KEY, band_sums, delimited_bands, population_table
from epilake.plans.triggers import landing_measures
from epilake.schemas import TESTING_COLUMNS, TESTING_TYPED
from epilake.sources.delimited import type_by_position, write_delimited

#: Setting for the number of partitions of the streaming state. Spark fixes it when a job first runs.
#: Without it, jobs whose groups grow with the feed take more than the default when much has landed by then.
STATE_PARTITIONS_CONF = "spark.epilake.state.partitions"
STATE_PARTITIONS = 8


# ---------------------------------------------------------------------------
# Sources, sinks and state locations.


def landed_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """A file stream over a landing folder, oldest files first.

    ``file_glob`` restricts the files taken from the folder; CSV landings are
    read by header with every cell as text.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", "\\")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def landed_csv_stream(
    spark: SparkSession, path: str, columns: list[str], max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of landed CSV files (every subfolder), cells as text, with landing columns from the files.

    ``landed_file`` is each row's file path and ``landed_at`` the file's
    modification time as UTC wall clock, so the stream has the same shape as
    the landed tables.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    reader = (
        spark.readStream.schema(schema)
        .option("header", True)
        .option("escape", "\\")
        .option("recursiveFileLookup", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(path).select(
        *columns,
        F.col("_metadata.file_path").alias("landed_file"),
        to_wall_clock(F.col("_metadata.file_modification_time")).alias("landed_at"),
    )


# Version of the checkpoint and output layout of the streaming jobs. A change to
# a job's state or output schema takes a new version, so an old checkpoint is
# never resumed by code it does not fit.
STATE_LAYOUT_VERSION = 3


def stream_home(spark: SparkSession, job: str, source: str) -> str:
    """Folder holding one job's checkpoint and output for one source and layout version."""
    key = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return session.zone_path(spark, "streams", job, f"v{STATE_LAYOUT_VERSION}-{key}")


def run_to_files(rows: DataFrame, path: str, checkpoint: str) -> None:
    """Run an append-only streaming frame into Parquet files (exactly once) until no input remains."""
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", path)
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def run_to_state(
    table: DataFrame, keys: list[str], checkpoint: str, publish: Callable[[DataFrame], None] | None = None,
    partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Run a streaming aggregate until no input remains and return all its groups so far.

    ``table`` is grouped by ``keys``; its other columns are counts, sums, least
    or greatest values. The groups are read from the state of the last committed
    micro-batch. ``publish``, for small tables, gets all groups after each
    micro-batch, again if one is repeated after a failure. ``partitions`` holds
    for a first run; later ones keep the number of the first.
    """
    spark = table.sparkSession
    writer = table.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if publish:
        writer = writer.outputMode("complete").foreachBatch(lambda groups, _: publish(groups))
    else:
        writer = writer.outputMode("update").format("noop")
    setting = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(setting)
    spark.conf.set(setting, spark.conf.get(STATE_PARTITIONS_CONF, str(partitions)))
    try:
        query = writer.start()
    finally:
        spark.conf.set(setting, previous)
    query.awaitTermination()
    return read_state(spark, checkpoint, table.schema, keys)


def read_state(spark: SparkSession, checkpoint: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The groups of a streaming aggregate as a table; empty if no micro-batch has been committed."""
    measures = [f for f in schema if f.name not in keys]
    kept = []
    for f in measures:
        kept.append(T.StructField(f.name, f.dataType))
        if isinstance(f.dataType, T.DecimalType):  # kept as a sum that starts from 0 and whether it is still empty
            kept.append(T.StructField(f"{f.name}_empty", T.BooleanType()))
    try:
        state = spark.read.format("statestore").load(checkpoint)
    except PySparkException as error:
        if error.getCondition() == "STDS_COMMITTED_BATCH_UNAVAILABLE":
            return spark.createDataFrame([], schema)
        raise
    groups = state.select("key.*", F.col("value").cast(T.StructType(kept)).alias("value"))
    value = lambda f: F.when(~F.col(f"value.{f.name}_empty"), F.col(f"value.{f.name}")) if isinstance(f.dataType, T.DecimalType) else F.col(f"value.{f.name}")
    return groups.select(*keys, *[value(f).alias(f.name) for f in measures])


# ---------------------------------------------------------------------------
# The jobs.


def stream_daily_totals(feed: DataFrame, home: str) -> DataFrame:
    """Daily case and death totals per code; late and revised rows keep updating their day."""
    return run_to_state(daily_totals(feed), ["country_code", "reported_date"], f"{home}/checkpoint")


def stream_upsert_latest(feed: DataFrame, home: str, partitions: int = STATE_PARTITIONS) -> DataFrame:
    """The latest landed value of each report; an older arrival never beats a newer one.

    Of rows that landed at the same time, the one with the greatest count text,
    then file, then country holds; a missing count ranks below any text. Most
    reports are unique, so rows go to the partition of their report before they are compared.
    """
    latest = F.max(F.struct("landed_at", "daily_count_text", "landed_file", "country")).alias("latest")
    reports = report_rows(feed).repartition(*REPORT_KEYS).groupBy(*REPORT_KEYS).agg(latest)
    table = run_to_state(reports, REPORT_KEYS, f"{home}/checkpoint", partitions=partitions)
    return table.select(
        *REPORT_KEYS, "latest.country", parse_long("latest.daily_count_text").alias("daily_count"), "latest.landed_at"
    )


def stream_landing_slices(feed: DataFrame, home: str) -> DataFrame:
    """Rows and counts per one-day window of landing time over all that has been read.

    Rows read after their window was first returned correct it, in whatever order files land.
    """
    stamped = feed.withColumn("window_start", window_start(F.col("landed_at")))
    table = run_to_state(stamped.groupBy("window_start").agg(*landing_measures()), ["window_start"], f"{home}/checkpoint")
    return table.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 DAY")).alias("window_end"), "rows", "cases", "deaths")


def stream_hospital_daily(feed: DataFrame, lookup: DataFrame, home: str) -> DataFrame:
    """The daily hospital table kept up to date from the feed stream.

    The lookup is joined when the table is read, so a changed lookup applies to
    all days alike.
    """
    return with_codes(run_to_state(occupancy_sums(feed), DAILY_KEY, f"{home}/checkpoint"), lookup)


def stream_testing_dedup(feed: DataFrame, home: str, partitions: int = STATE_PARTITIONS) -> DataFrame:
    """One row per distinct nine-cell submission with the earliest landing time seen for it."""
    first = feed.repartition(*TESTING_COLUMNS).groupBy(*TESTING_COLUMNS).agg(F.min("landed_at").alias("first_landed_at"))
    table = run_to_state(first, TESTING_COLUMNS, f"{home}/checkpoint", partitions=partitions)
    return type_by_position(table, TESTING_TYPED, keep=["first_landed_at"])


TESTING_APPENDED = T.StructType(TESTING_TYPED.fields + [T.StructField("landed_file", T.StringType())])


def stream_testing_files(spark: SparkSession, feed: DataFrame, home: str) -> DataFrame:
    """Append every row of every newly landed testing file, typed by position, exactly once."""
    typed = type_by_position(feed, TESTING_TYPED, keep=["landed_file"])
    run_to_files(typed, f"{home}/table", f"{home}/checkpoint")
    return spark.read.schema(TESTING_APPENDED).parquet(f"{home}/table")


def stream_population_files(
    spark: SparkSession, path: str, lookup: DataFrame, home: str, output: str, year: int = 2019, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the processed population table up to date as files of it arrive, each counted once.

    ``path`` holds tab-separated files, gzip ones among them, each with its own
    header; the first must have landed. All have the same columns: a file whose
    header differs stops the job before any of its lines count. The lines of one country may lie in several
    files: their percentages add up in the streaming state. After every
    micro-batch, ``output`` is replaced with the table of all lines so far as
    headed CSV. Returns that table, ordered by country.
    """
    lines = delimited_bands(spark, path, year, max_files_per_trigger)
    publish = lambda sums: write_delimited(population_table(sums, lookup), output)
    return population_table(run_to_state(band_sums(lines), BAND_KEY, f"{home}/checkpoint", publish), lookup)
