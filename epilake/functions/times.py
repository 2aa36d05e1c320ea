"""Conversions between UTC wall-clock timestamps and instants.

Landing times are stored as ``timestamp_ntz`` holding the UTC wall clock.
Watermarks and file metadata use ``timestamp`` instants instead. Converting
through epoch microseconds keeps both independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def to_instant(wall_clock: Column) -> Column:
    """A UTC wall-clock ``timestamp_ntz`` as a ``timestamp`` instant."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(EPOCH), wall_clock))


def to_wall_clock(instant: Column) -> Column:
    """A ``timestamp`` instant as its UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(EPOCH))
