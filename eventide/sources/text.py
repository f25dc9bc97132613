"""Line-oriented text files, the input format of the behaviour and access-log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# The UTF-8 byte order mark; Hadoop's line reader drops it from the start of every file.
BYTE_ORDER_MARK = "\ufeff"
BOM_BYTES = 3


def read_lines(spark: SparkSession, path: str, keep_bom: bool = True) -> DataFrame:
    """One row per line of every file under ``path``, split on LF only, nothing removed.

    ``lineSep`` is fixed to LF so a trailing CR stays part of the line, and whole lines are kept
    however long. Files are split across tasks by ``spark.sql.files.maxPartitionBytes``.

    The line reader drops a byte order mark at the very start of a file. With ``keep_bom`` it is
    put back: per file, the bytes of the lines read plus their line feeds fall short of the file
    size by exactly the mark's 3 bytes when one was dropped, and the mark is prepended to that
    file's first line. This costs one small aggregate (one row per file and task).
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    if not keep_bom:
        return lines
    raw = lines.select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_size").alias("_size"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    per_file = raw.groupBy("_file", "_size").agg(
        F.sum(F.octet_length("value") + 1).alias("_bytes"),
        F.min(F.when(F.col("_block") == 0, F.col("_pos"))).alias("_first"),
    )
    shortfall = F.col("_size") - F.col("_bytes")
    stripped = per_file.where(shortfall.isin(BOM_BYTES - 1, BOM_BYTES)).select("_file", "_first")
    joined = raw.join(stripped, "_file", "left")
    first = F.coalesce(F.col("_pos") == F.col("_first"), F.lit(False))
    return joined.select(F.when(first, F.concat(F.lit(BYTE_ORDER_MARK), "value")).otherwise(F.col("value")).alias("value"))


def write_lines(lines: DataFrame, path: str, column: str = "value") -> None:
    """Write ``column`` as UTF-8 text, one line per row, each followed by LF."""
    lines.select(F.col(column).alias("value")).write.option("lineSep", "\n").mode("errorifexists").text(path)
