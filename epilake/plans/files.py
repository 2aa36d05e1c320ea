"""The processed jobs run from landed delimited files to processed CSV folders.

In a deployment the feeds arrive as files: CSV for cases and deaths,
hospital and testing, a TSV (possibly gzip) for population, and CSV for the
country and calendar lookups. These jobs read the files with the same rules
the table-based jobs use. Testing cells are bound by position and typed by
the shared parsers. The other feeds are read by header as text, with the
file name and modification time as ``landed_file`` and ``landed_at``. The
processed folder is replaced with headed CSV. :func:`landed_to_processed_files`
runs all four from one raw zone and counts what it writes on the way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epilake.functions.parsing import empty_as_null
from epilake.functions.times import to_wall_clock
from epilake.plans.cases import cases_and_deaths
from epilake.plans.common import publish_csv
from epilake.plans.hospital import hospital_daily
from epilake.plans.population import population_by_age
from epilake.plans.testing import testing_weekly
from epilake.schemas import COUNTRY_NARROW, TESTING_COLUMNS
from epilake.sources.delimited import read_delimited, write_delimited
from epilake.sources.fetch import land_sources, read_manifest
from epilake.sources.text_files import read_lines

# The calendar file typed by position, columns named as its header.
CALENDAR_FILE = T.StructType([
    T.StructField("date_key", T.IntegerType()), T.StructField("date", T.DateType()),
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()), T.StructField("day_name", T.StringType()),
    T.StructField("day_of_year", T.LongType()), T.StructField("week_of_month", T.LongType()),
    T.StructField("week_of_year", T.LongType()), T.StructField("month_name", T.StringType()),
    T.StructField("year_month", T.IntegerType()), T.StructField("year_week", T.IntegerType()),
])

TESTING_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in TESTING_COLUMNS])


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """A landed feed read by header, all cells text, with each row's file name and modification time.

    Feeds land in one subfolder per landing day, so every subfolder is read.
    """
    return read_delimited(spark, path, recursive=True).select(
        "*",
        F.col("_metadata.file_path").alias("landed_file"),
        to_wall_clock(F.col("_metadata.file_modification_time")).alias("landed_at"),
    )


def land_manifest_files(spark: SparkSession, manifest_path: str, raw_root: str) -> DataFrame:
    """Fetch the sources listed in a JSON manifest into the raw zone; one status row per source."""
    return land_sources(read_manifest(spark, manifest_path), raw_root)


def testing_weekly_files(
    spark: SparkSession, testing_path: str, calendar_path: str, lookup_path: str, out_path: str
) -> DataFrame:
    """Weekly testing from files: the feed bound by position, the lookup's first three columns only."""
    raw = read_delimited(spark, testing_path, TESTING_TEXT)
    calendar = read_delimited(spark, calendar_path, CALENDAR_FILE)
    lookup = read_delimited(spark, lookup_path, COUNTRY_NARROW)
    return publish_csv(testing_weekly(raw, calendar, lookup), out_path)


def cases_and_deaths_files(spark: SparkSession, feed_path: str, lookup_path: str, out_path: str) -> DataFrame:
    """Daily cases and deaths from the landed feed files and the country lookup file."""
    result = cases_and_deaths(read_feed_files(spark, feed_path), read_delimited(spark, lookup_path))
    return publish_csv(result, out_path)


def hospital_daily_files(spark: SparkSession, feed_path: str, lookup_path: str, out_path: str) -> DataFrame:
    """Daily hospital and ICU occupancy from the landed feed files and the country lookup file."""
    result = hospital_daily(read_feed_files(spark, feed_path), read_delimited(spark, lookup_path))
    return publish_csv(result, out_path)


def population_by_age_files(spark: SparkSession, tsv_path: str, lookup_path: str, out_path: str) -> DataFrame:
    """Population by age from the (possibly gzip) TSV and the country lookup file, ordered by country."""
    result = population_by_age(read_lines(spark, tsv_path), read_delimited(spark, lookup_path))
    return publish_csv(result, out_path)


def write_counted(df: DataFrame, path: str) -> list[tuple[str, int, int, int]]:
    """Replace ``path`` with ``df`` as headed CSV; (column, place from 1, rows, rows with a value) for each column.

    The counts are taken while the rows are written, so nothing is read or computed twice.
    """
    seen = Observation()
    filled = [F.count(F.col(c)).alias(f"filled_{i}") for i, c in enumerate(df.columns)]
    write_delimited(df.observe(seen, F.count(F.lit(1)).alias("rows"), *filled), path)
    counts = seen.get
    return [(c, i + 1, counts["rows"], counts[f"filled_{i}"]) for i, c in enumerate(df.columns)]


WRITTEN = "dataset string, column_name string, position int, rows bigint, filled bigint"


def landed_to_processed_files(spark: SparkSession, raw_folder: str, processed_folder: str) -> DataFrame:
    """Run the four processed jobs from the files of a raw zone; return what each wrote per column.

    ``raw_folder`` holds one subfolder for each input, named as the landed
    tables: ``cases_deaths_raw``, ``hospital_raw``, ``testing_raw``,
    ``country_lookup`` and ``calendar_lookup`` with headed CSV, and
    ``population_tsv`` with tab-separated text. Empty cells count as missing. Each output replaces its subfolder
    of ``processed_folder``, named by its dataset. An output without rows
    reports its columns with zeros.
    """
    def feed(name: str) -> DataFrame:
        cells = read_feed_files(spark, f"{raw_folder}/{name}")
        return cells.select(*[empty_as_null(c).alias(c) for c in cells.columns[:-2]], *cells.columns[-2:])

    lookup_text = read_delimited(spark, f"{raw_folder}/country_lookup")
    lookup = lookup_text.select(*[empty_as_null(c).alias(c) for c in lookup_text.columns])
    calendar = read_delimited(spark, f"{raw_folder}/calendar_lookup", CALENDAR_FILE)
    outputs = {
        "cases_and_deaths": cases_and_deaths(feed("cases_deaths_raw"), lookup),
        "hospital_admissions_daily": hospital_daily(feed("hospital_raw"), lookup),
        "testing_weekly": testing_weekly(read_delimited(spark, f"{raw_folder}/testing_raw", TESTING_TEXT), calendar, lookup),
        "population_by_age": population_by_age(read_lines(spark, f"{raw_folder}/population_tsv"), lookup),
    }
    written = [(name, *row) for name, df in outputs.items() for row in write_counted(df, f"{processed_folder}/{name}")]
    return spark.createDataFrame(written, WRITTEN)
