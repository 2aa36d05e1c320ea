"""Shared steps of the batch jobs: loading the landed tables and publishing outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epilake import session
from epilake.sources.delimited import write_delimited


def landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table (feed, lookup or log) from the input folder."""
    return session.read_table(spark, folder, name)


def publish_csv(df: DataFrame, path: str) -> DataFrame:
    """Compute ``df`` once, replace ``path`` with it as headed CSV and return it.

    The result is checkpointed to the shared checkpoint folder first, so the
    CSV write and whoever reads the returned frame share one computation and
    no lineage back to the raw feeds.
    """
    done = session.cut_lineage(df)
    write_delimited(done, path)
    return done
