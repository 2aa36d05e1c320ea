"""Cell parsers for landed feeds.

Every landed feed keeps its cells as text. These functions turn one text
column into a typed column with plain Spark SQL expressions, so they stay
inside whole-stage code generation and never raise: a cell that does not fit
its type becomes NULL and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-cell patterns for the accepted text forms.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DIGITS_PATTERN = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_as_null(c: Column | str) -> Column:
    """The text itself, with the empty string read as NULL."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def parse_long(c: Column | str) -> Column:
    """An optional sign plus digits that fit 64 bits, else NULL.

    '12.0', '1 204', 'NA', '-' and '' all give NULL; negative values stay.
    """
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def parse_trimmed_long(c: Column | str) -> Column:
    """Like :func:`parse_long` after removing surrounding spaces."""
    return parse_long(F.trim(_col(c)))


def parse_double(c: Column | str) -> Column:
    """A decimal number as double; the text 'NaN' gives NaN; else NULL."""
    c = _col(c)
    return (
        F.when(c == F.lit("NaN"), F.lit(float("nan")))
        .when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
    )


def parse_plain_decimal(c: Column | str, precision: int = 30, scale: int = 8) -> Column:
    """A plain decimal number as an exact decimal, else NULL ('<5', 'NA', '')."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL_PATTERN), c.try_cast(f"decimal({precision},{scale})"))


def parse_iso_day(c: Column | str) -> Column:
    """A valid calendar day written yyyy-MM-dd, else NULL ('2020-02-30', '31/12/2021')."""
    c = _col(c)
    return F.when(c.rlike(ISO_DAY_PATTERN), c.try_cast("date"))


def parse_percentage(c: Column | str) -> Column:
    """A population percentage as decimal(4,2).

    Every lower-case letter a-z is removed (flags such as 'bp'), spaces are
    trimmed and the rest is read with two decimals, rounded half up. Text
    that is no number (': ', '7.1 P', '') or a value of 100 or more, which
    does not fit four digits, gives NULL.
    """
    cleaned = F.trim(F.regexp_replace(_col(c), "[a-z]", ""))
    return F.when(cleaned.rlike(DECIMAL_PATTERN), cleaned.try_cast("decimal(4,2)"))


def round_half_away(c: Column | str) -> Column:
    """Round an exact decimal to a whole number, halves away from zero, as bigint."""
    return F.round(_col(c), 0).try_cast("bigint")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; NULL when either is NULL or the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
