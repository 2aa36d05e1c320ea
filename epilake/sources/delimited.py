"""Delimited text in and out of the lake.

Feeds arrive as headed CSV with '"' as quote and '\\' as escape. Two reading
regimes exist: by header with every cell as text, and against a fixed schema
bound by position. The second regime is offered both for files
(:func:`read_delimited` with a schema) and for text frames already landed as
tables (:func:`type_by_position`), with the same cell rules either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epilake.functions.parsing import empty_as_null, parse_double, parse_iso_day, parse_long


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    sep: str = ",",
    quote: str = '"',
    escape: str = "\\",
    recursive: bool = False,
) -> DataFrame:
    """Read every delimited file under ``path`` (in every subfolder too when ``recursive``).

    Without a schema the header names the columns and every cell is text.
    With a schema the header is skipped and fields bind by position; cells
    that do not fit become NULL (permissive mode), and a schema narrower than
    the file reads only the leading columns. gzip files are decompressed by
    their extension.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", quote)
        .option("escape", escape)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("recursiveFileLookup", recursive)
    )
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", True)
    else:
        reader = reader.option("inferSchema", False)
    return reader.csv(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True) -> None:
    """Replace ``path`` with headed delimited parts, whitespace kept as it is."""
    (
        df.write.mode("overwrite")
        .option("header", header)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", "\\")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _typed_cell(column: str, dtype: T.DataType):
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return parse_long(column).cast(dtype)
    if isinstance(dtype, T.DoubleType):
        return parse_double(column)
    if isinstance(dtype, T.DateType):
        return parse_iso_day(column)
    return empty_as_null(column)


def type_by_position(df: DataFrame, schema: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """Bind the leading text columns of ``df`` to ``schema`` by position.

    Integers must be an optional sign plus digits fitting 64 bits; doubles a
    decimal number or 'NaN'; text passes with the empty string as NULL. No
    row is dropped for a bad cell. Columns named in ``keep`` pass unchanged
    after the typed ones.
    """
    names = df.columns[: len(schema.fields)]
    typed = [
        _typed_cell(name, field.dataType).alias(field.name)
        for name, field in zip(names, schema.fields)
    ]
    return df.select(*typed, *[F.col(c) for c in (keep or [])])


def leading_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Keep the first ``len(names)`` columns under the given names, empty text as NULL."""
    return df.select(*[empty_as_null(c).alias(n) for c, n in zip(df.columns, names)])
