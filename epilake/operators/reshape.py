"""Reshaping: pivots of long indicator rows into measure columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_sum(
    df: DataFrame,
    keys: list[str],
    on: str,
    value: str,
    labels: dict[str, str] | None = None,
) -> DataFrame:
    """Group by ``keys`` and sum ``value`` into one column per value of ``on``.

    With ``labels`` ({value of ``on``: output column}) the columns are fixed:
    values not listed add nothing, and a listed value absent from the data
    gives a NULL column. Without ``labels`` one column per distinct value
    found is made, which costs an extra job to discover the values. A cell
    with no non-NULL value is NULL.
    """
    if labels is None:
        return df.groupBy(*keys).pivot(on).agg(F.sum(value))
    measures = [
        F.sum(F.when(F.col(on) == F.lit(label), F.col(value))).alias(column)
        for label, column in labels.items()
    ]
    return df.groupBy(*keys).agg(*measures)
