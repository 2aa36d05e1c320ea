"""Joins of feeds to the country and calendar lookups.

The lookups are dimensions: a few hundred countries and a few thousand days,
fixed while the feeds grow. The joins carry no hint: Spark broadcasts a lookup
while its size in bytes is under ``spark.sql.autoBroadcastJoinThreshold`` and
shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.functions.parsing import parse_trimmed_long


def countries_by(lookup: DataFrame, key: str) -> DataFrame:
    """One row per value of ``key`` with codes and population, so a join never repeats or loses rows.

    ``key`` is ``country`` or ``country_code_3_digit``. Of several lookup rows
    with one key, the row with the least two-letter code, then three-letter
    code, then population text holds, nulls last. The population text becomes an
    integer when it is digits after trimming spaces, else NULL.
    """
    taken = [c for c in ("country_code_2_digit", "country_code_3_digit", "population") if c != key]
    order = F.struct(*[part for c in taken for part in (F.col(c).isNull().alias(f"{c}_absent"), F.col(c))])
    least = lookup.groupBy(key).agg(F.min(order).alias("least"))
    return least.select(key, *[F.col(f"least.{c}").alias(c) for c in taken]).withColumn(
        "population", parse_trimmed_long("population")
    )


def with_country(
    df: DataFrame,
    dim: DataFrame,
    on: str,
    key: str,
    take: list[str],
    how: str = "left",
    prefix: str = "lk_",
) -> DataFrame:
    """Add lookup columns to ``df`` by an exact, case-sensitive key match.

    ``on`` is the feed column, ``key`` the lookup column; ``take`` lists the
    lookup columns to add. With ``how='left'`` unmatched rows keep NULLs; with
    ``how='inner'`` they drop, as do NULL keys.
    """
    right = dim.select(F.col(key).alias(prefix + "key"), *[F.col(c).alias(prefix + c) for c in take])
    right = right.where(F.col(prefix + "key").isNotNull())
    joined = df.join(right, df[on] == right[prefix + "key"], how)
    return joined.select(
        *[df[c] for c in df.columns],
        *[F.col(prefix + c).alias(c) for c in take],
    )
