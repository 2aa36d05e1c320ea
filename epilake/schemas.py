"""Schemas of the feeds, lookups, processed outputs and serving tables."""

from __future__ import annotations

from pyspark.sql import types as T


# The landed feeds, every cell text, in file column order.
CASES_DEATHS_COLUMNS = [
    "country", "country_code", "continent", "population", "indicator",
    "daily_count", "date", "rate_14_day", "source",
]
HOSPITAL_COLUMNS = ["country", "indicator", "date", "year_week", "value", "source", "url"]
TESTING_COLUMNS = [
    "country", "country_code", "year_week", "new_cases", "tests_done", "population",
    "testing_rate", "positivity_rate", "testing_data_source",
]
COUNTRY_COLUMNS = ["country", "country_code_2_digit", "country_code_3_digit", "continent", "population"]
LANDING_COLUMNS = ["landed_file", "landed_at"]

# The weekly testing feed typed by position, as the weekly job binds it.
TESTING_TYPED = T.StructType([
    T.StructField("country", T.StringType()), T.StructField("country_code", T.StringType()),
    T.StructField("year_week", T.StringType()), T.StructField("new_cases", T.LongType()),
    T.StructField("tests_done", T.LongType()), T.StructField("population", T.LongType()),
    T.StructField("testing_rate", T.DoubleType()), T.StructField("positivity_rate", T.DoubleType()),
    T.StructField("testing_data_source", T.StringType()),
])

# Only the first three columns of the country lookup.
COUNTRY_NARROW = T.StructType([
    T.StructField("country", T.StringType()), T.StructField("country_code_2_digit", T.StringType()),
    T.StructField("country_code_3_digit", T.StringType()),
])

# The columns of the processed weekly table.
TESTING_WEEKLY = [
    "country", "country_code_2_digit", "country_code_3_digit", "year_week", "week_start_date", "week_end_date",
    "new_cases", "tests_done", "population", "testing_rate", "positivity_rate", "testing_data_source",
]

AGE_BANDS = ["Y0_14", "Y15_24", "Y25_49", "Y50_64", "Y65_79", "Y80_MAX"]
AGE_BAND_COLUMNS = [
    "age_group_0_14", "age_group_15_24", "age_group_25_49",
    "age_group_50_64", "age_group_65_79", "age_group_80_max",
]

# Serving tables: name -> (column, SQL type) in table order.
SERVING_DATABASE = "covid_reporting"
SERVING_TABLES: dict[str, list[tuple[str, str]]] = {
    "cases_and_deaths": [
        ("country", "VARCHAR(100)"),
        ("country_code_2_digit", "VARCHAR(2)"),
        ("country_code_3_digit", "VARCHAR(3)"),
        ("population", "BIGINT"),
        ("cases_count", "BIGINT"),
        ("deaths_count", "BIGINT"),
        ("reported_date", "DATE"),
        ("source", "VARCHAR(500)"),
    ],
    "hospital_admissions_daily": [
        ("country", "VARCHAR(100)"),
        ("country_code_2_digit", "VARCHAR(2)"),
        ("country_code_3_digit", "VARCHAR(3)"),
        ("population", "BIGINT"),
        ("reported_date", "DATE"),
        ("hospital_occupancy_count", "BIGINT"),
        ("icu_occupancy_count", "BIGINT"),
        ("source", "VARCHAR(500)"),
    ],
    "testing": [
        ("country", "VARCHAR(100)"),
        ("country_code_2_digit", "VARCHAR(2)"),
        ("country_code_3_digit", "VARCHAR(3)"),
        ("year_week", "VARCHAR(8)"),
        ("week_start_date", "DATE"),
        ("week_end_date", "DATE"),
        ("new_cases", "BIGINT"),
        ("tests_done", "BIGINT"),
        ("population", "BIGINT"),
        ("testing_data_source", "VARCHAR(500)"),
    ],
}

# Reason codes for values a serving column cannot hold, per column.
LENGTH_REASONS = {
    "country": "country_too_long",
    "country_code_2_digit": "code2_too_long",
    "country_code_3_digit": "code3_too_long",
    "year_week": "year_week_too_long",
    "source": "source_too_long",
    "testing_data_source": "source_too_long",
}
