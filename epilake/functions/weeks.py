"""Week labels.

Two labellings meet in this data. The calendar lookup labels a day with its
calendar year and its ISO week number ('2019-W01' then runs from 2019-01-01 to
2019-12-31, because 2019-12-30 and 2019-12-31 are ISO week 1 of 2020). The
feeds label weeks the ISO way, year of the week plus its number. Both are
plain expressions over dates, so no lookup join is needed to name a week.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_WEEK_LABEL_PATTERN = r"^([0-9]{4})-W([0-9]{2})\z"


def week_label(year: Column, week: Column) -> Column:
    """'<year>-W<week padded to two digits>'; NULL when either part is NULL."""
    return F.concat(year.cast("string"), F.lit("-W"), F.lpad(week.cast("string"), 2, "0"))


def iso_year(day: Column) -> Column:
    """The ISO week-numbering year of a date."""
    return F.extract(F.lit("YEAROFWEEK"), day)


def iso_week_label(day: Column) -> Column:
    """The ISO week of a date as 'YYYY-Www'."""
    return week_label(iso_year(day), F.weekofyear(day))


def iso_week_monday(day: Column) -> Column:
    """The Monday starting the ISO week holding a date."""
    return F.date_sub(day, ((F.dayofweek(day) + 5) % 7))


def iso_label_monday(label: Column) -> Column:
    """The Monday of a well-formed ISO week label 'YYYY-Www', NULL when malformed or absent.

    Week 1 is the week holding 4 January; a year has 53 weeks exactly when
    28 December falls in week 53, so any other week number names no week.
    """
    year = F.regexp_extract(label, ISO_WEEK_LABEL_PATTERN, 1)
    week = F.regexp_extract(label, ISO_WEEK_LABEL_PATTERN, 2).try_cast("int")
    jan4 = F.make_date(year.try_cast("int"), F.lit(1), F.lit(4))
    weeks_in_year = F.weekofyear(F.make_date(year.try_cast("int"), F.lit(12), F.lit(28)))
    monday = F.date_add(iso_week_monday(jan4), (week - 1) * 7)
    valid = label.rlike(ISO_WEEK_LABEL_PATTERN) & (week >= 1) & (week <= weeks_in_year)
    return F.when(valid, monday)
