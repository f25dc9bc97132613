"""Counts of events and of their distinct values, exact at any group size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def events_and_distinct(events: DataFrame, keys: dict[str, Column], value: str, count_name: str, distinct_name: str) -> DataFrame:
    """Events and distinct non-null ``value``s per ``keys``.

    Both levels count before they shuffle, so a hot group never meets in one task as rows.
    """
    pairs = events.groupBy(*[column.alias(name) for name, column in keys.items()], value).agg(F.count("*").alias("_n"))
    return pairs.groupBy(*keys).agg(F.sum("_n").alias(count_name), F.count(value).cast("double").alias(distinct_name))
