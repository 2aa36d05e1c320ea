"""Time slices of the feeds and of the trigger history.

Triggers ran pipelines over fixed, non-overlapping windows. Here those
windows are data: rows are assigned to ``[start, start + size)`` slices of
their landing time, child windows are paired with the parent window they
depend on (the child's start shifted by a fixed offset), and a window's rows
are released only once the upstream window succeeded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUCCEEDED = "Succeeded"
FAILED = "Failed"


def window_start(ts: Column, size: str = "1 day") -> Column:
    """Start of the tumbling window of ``size`` (aligned to 00:00:00 UTC) holding ``ts``."""
    return F.window(ts, size).start


def tumble(df: DataFrame, ts: str, size: str, measures: list[Column]) -> DataFrame:
    """Aggregate ``measures`` per tumbling window ``[start, start + size)`` of column ``ts``."""
    return (
        df.groupBy(F.window(F.col(ts), size).alias("w"))
        .agg(*measures)
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "*")
        .drop("w")
    )


def succeeded_windows(runs: DataFrame, trigger: str) -> DataFrame:
    """Distinct window starts of ``trigger`` that have at least one successful run."""
    return (
        runs.where((F.col("trigger_name") == F.lit(trigger)) & (F.col("status") == F.lit(SUCCEEDED)))
        .select("window_start")
        .distinct()
    )


def align(runs: DataFrame, children: list[str], parent: str, offset: str) -> DataFrame:
    """Pair each child window with the parent window starting ``offset`` earlier, with both outcomes."""
    child = (
        runs.where(F.col("trigger_name").isin(children))
        .groupBy("trigger_name", "window_start")
        .agg(
            F.max((F.col("status") == F.lit(SUCCEEDED)).cast("int")).cast("boolean").alias("child_succeeded"),
            F.count(F.lit(1)).alias("runs"),
        )
        .withColumn("parent_window_start", F.col("window_start") - F.expr(f"INTERVAL {offset}"))
    )
    parents = succeeded_windows(runs, parent).withColumnRenamed("window_start", "parent_start")
    joined = child.join(parents, child["parent_window_start"] == parents["parent_start"], "left")
    return joined.select(
        "trigger_name", "window_start", "parent_window_start",
        F.col("parent_start").isNotNull().alias("parent_succeeded"),
        "child_succeeded", "runs",
    )


def gate(df: DataFrame, ts: str, runs: DataFrame, upstream: str, size: str = "1 day") -> tuple[DataFrame, DataFrame]:
    """Split feed rows by whether the upstream window holding ``ts`` succeeded.

    Returns ``(released rows with window_start, held windows with row counts)``.
    A later failed rerun does not revoke a success.
    """
    stamped = df.withColumn("window_start", window_start(F.col(ts), size))
    released = succeeded_windows(runs, upstream)
    rows = stamped.join(released, "window_start", "left_semi")
    per_window = stamped.groupBy("window_start").agg(F.count(F.lit(1)).alias("rows"))
    held = per_window.join(released, "window_start", "left_anti")
    return rows.select(*df.columns, "window_start"), held


def rerun_backlog(runs: DataFrame) -> DataFrame:
    """Windows without a successful run, with attempts, failures and the latest run's outcome."""
    latest = F.max_by(F.struct("status", "message"), F.struct("run_started_at", "run_id"))
    g = runs.groupBy("trigger_name", "window_start").agg(
        F.max("window_end").alias("window_end"),
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("status") == F.lit(FAILED), 1)).alias("failed"),
        F.max((F.col("status") == F.lit(SUCCEEDED)).cast("int")).alias("any_success"),
        latest.alias("last"),
    )
    return g.where(F.col("any_success") == 0).select(
        "trigger_name", "window_start", "window_end", "attempts", "failed",
        F.col("last.status").alias("last_status"), F.col("last.message").alias("last_message"),
    )
