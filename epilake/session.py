"""Where a job finds its input tables and where it may write.

Inputs are named tables under one folder (``<folder>/<name>.parquet``), the
landed form of the feeds. Outputs go to the lake: processed CSV folders,
serving tables, landed raw files and streaming progress. The lake lives under
``spark.epilake.lake.root`` when that is set, else under the shared folder
the cluster names in ``spark.checkpoint.dir``. Only when neither is set (a
local session, as in tests) is a fresh local folder taken and set as the
checkpoint folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

LAKE_ROOT_CONF = "spark.epilake.lake.root"
#: About so many rows of a table go to one task that sorts or groups them, which bounds its memory.
ROWS_PER_TASK = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named input table from a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def partitions_for(rows: DataFrame, least: int) -> int:
    """How many partitions a table needs for tasks of a like size, however large it is; at least ``least``."""
    return max(least, -(-rows.count() // ROWS_PER_TASK))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set to a fresh local folder only when unset.

    The session setting ``spark.checkpoint.dir`` wins; the context's
    checkpoint folder is pointed at it when it was set after start-up.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it without its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def lake_root(spark: SparkSession) -> str:
    """Root folder of the lake's writable zones."""
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if not root:
        root = checkpoint_root(spark).rstrip("/") + "/epilake-lake"
        spark.conf.set(LAKE_ROOT_CONF, root)
    return root.rstrip("/")


def zone_path(spark: SparkSession, zone: str, *parts: str) -> str:
    """Path of a dataset inside a zone of the lake, e.g. ``processed/testing``."""
    return "/".join([lake_root(spark), zone, *parts])
