"""Classes of rows that links connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.graph import connected_components


def linked_classes(links: DataFrame, one: str, other: str) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id that ``links`` names."""
    pairs = links.select(F.col(one).alias("a"), F.col(other).alias("b"))
    ends = pairs.select(F.col("a").alias("id"), F.col("b").alias("via")).unionByName(
        pairs.select(F.col("b").alias("id"), F.col("b").alias("via")))
    return connected_components(ends, "id", "via").withColumnRenamed("label", "component")
