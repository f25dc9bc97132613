"""Small tables built by the tests, written as Parquet into a data folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

SCHEMAS = {
    "behavior_lines": "line_id bigint, value string",
    "access_log_lines": "line_id bigint, value string",
    "login_events": "seq bigint, user_id bigint, ip string, status string, time_s bigint",
    "order_events": "seq bigint, order_id bigint, action string, time_s bigint",
    "behavior_topic": "topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int, "
    "key binary, value binary",
}


def write_tables(spark: SparkSession, folder: str, **tables) -> str:
    """Write each keyword's rows as ``<folder>/<name>.parquet``; line tables may be plain strings."""
    os.makedirs(folder, exist_ok=True)
    for name, rows in tables.items():
        if name in ("behavior_lines", "access_log_lines") and rows and isinstance(rows[0], str):
            rows = [(i + 1, v) for i, v in enumerate(rows)]
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder


def rows(df, *cols):
    """Sorted tuples of ``cols`` (all columns when none given)."""
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())
