"""Parquet tables of a data folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; scans prune columns and push filters down."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def parts_for(table: DataFrame, each: int = 8) -> int:
    """How many partitions to shuffle the rows of ``table`` into so that none grows with the table.

    ``each`` for every part that the table is read in; the number of these follows its size, which
    ``spark.sql.shuffle.partitions`` does not.
    """
    return each * max(1, table.rdd.getNumPartitions())
