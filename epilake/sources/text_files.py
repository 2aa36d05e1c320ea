"""Line-oriented text files: the population TSV as it lands, compressed or plain.

A delimited file whose header carries commas, backslashes and trailing
spaces is safest handled as lines: the bytes stay exactly as written and
the cells are cut later with column expressions. Line numbers follow file
order: files by name, then position within each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` with its 0-based number in file order.

    Only a line feed ends a line. gzip files are decompressed by their
    extension, each by one task. Lines are numbered without a sort: the lines
    of each block of a file are counted, the counts added up to each block's
    first number, and a line's place in its block added to that.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").alias("line"),
    )
    counts = lines.groupBy("file", "block").agg(F.count("*").alias("n"), F.min("seq").alias("first"))
    before = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)  # one row for each block
    offsets = counts.select(
        "file", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")
    )
    return lines.join(offsets, ["file", "block"]).select((F.col("seq") + F.col("shift")).alias("line_no"), "line")


def write_lines(lines: DataFrame, path: str, compression: str | None = None, partitions: int | None = None) -> None:
    """Replace ``path`` with the lines in ``line_no`` order, each followed by a newline, bytes untouched.

    Lines are range-partitioned by number, so part files follow each other in
    line order and every task writes one contiguous run. Without a number of
    ``partitions``, Spark chooses it by size.
    """
    parts = lines.repartitionByRange(partitions, "line_no") if partitions else lines.repartitionByRange("line_no")
    writer = parts.sortWithinPartitions("line_no").select("line").write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def decompress_copy(spark: SparkSession, source: str, target: str, partitions: int | None = None) -> DataFrame:
    """Copy a (possibly gzip-compressed) text file set to ``target`` as plain text, line for line.

    Returns the copy as read back from ``target``.
    """
    write_lines(read_lines(spark, source), target, partitions=partitions)
    return read_lines(spark, target)
