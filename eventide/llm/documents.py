"""The documents table: its columns, and rows taken out of Arrow batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents that models never learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` of ``rows``, all of them if there are fewer, chosen by a hash of ``key``."""
    count = rows.count()
    if count <= most:
        return rows
    return rows.where(sampled(key, most, count))


def sampled(key: str, most: int, count: int) -> Column:
    """True for about ``most`` of ``count`` keys; the hash has 62 bits, so that any share can be met."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(97), F.col(key)), 2) < F.lit((most << 62) // count)
