"""One live overview of the shop from its four streams: what happened in each few minutes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.plans.clickstream import VALID_BEHAVIOR_ROWS_CTE
from eventide.plans.weblog import VALID_REQUEST_ROWS_CTE
from eventide.streaming.clocks import access_log_set_aside, behavior_set_aside, events_set_aside, in_time
from eventide.streaming.jobs import LINES_SCHEMA, LOGIN_SCHEMA, ORDER_SCHEMA, start_batches
from eventide.streaming.markers import END_OF_INPUT_SECONDS, is_end_marker
from eventide.streaming.sinks import BatchSink, read_output
from eventide.streaming.windows import access_log_stream_events, behavior_stream_events

SOURCES = {"behavior_lines": LINES_SCHEMA, "access_log_lines": LINES_SCHEMA, "login_events": LOGIN_SCHEMA, "order_events": ORDER_SCHEMA}
COUNTS = ["views", "purchases", "requests", "failed_logins", "orders", "payments"]
PULSE = "interval_start timestamp, " + ", ".join(f"{name} bigint" for name in COUNTS)

SHOP_PULSE_SQL = VALID_BEHAVIOR_ROWS_CTE + VALID_REQUEST_ROWS_CTE.replace("WITH", ",", 1) + """
, rows AS (
  SELECT sec, CASE behavior WHEN 'pv' THEN 'views' WHEN 'buy' THEN 'purchases' END AS kind FROM behavior_rows
  UNION ALL SELECT sec, 'requests' FROM request_rows
  UNION ALL SELECT time_s, CASE WHEN status = 'error' THEN 'failed_logins' END FROM login_events
  UNION ALL SELECT time_s, CASE action WHEN 'create' THEN 'orders' WHEN 'pay' THEN 'payments' END FROM order_events)
SELECT make_timestamp((sec - sec % 300) * 1000000) AS interval_start, """ + ", ".join(
    f"count(*) FILTER (kind = '{name}') AS {name}" for name in COUNTS) + """
FROM rows WHERE sec >= 0 AND sec < 1773100800 GROUP BY 1"""


def _kinds(column: str, **values: str) -> Column:
    """The name of the count that a row belongs to, by the exact value of ``column``; null for none."""
    return F.coalesce(*[F.when(F.col(column) == value, name) for name, value in values.items()])


def shop_events(sources: dict[str, DataFrame], latest: Column, lateness: str) -> DataFrame:
    """``ts, kind, marker`` of all rows with a possible time. Each source has a watermark of its own.

    Spark lets windows close by the slowest of the four, so a source that lags behind loses nothing.
    """
    def events(name: str) -> DataFrame:
        rows = in_time(sources[name], F.col("time_s"), latest)
        return rows.select("*", F.timestamp_seconds("time_s").alias("ts"), is_end_marker(F.col("time_s"), END_OF_INPUT_SECONDS).alias("_marker"))

    kinds = [
        (behavior_stream_events(sources["behavior_lines"], latest), _kinds("behavior", views="pv", purchases="buy")),
        (access_log_stream_events(sources["access_log_lines"], latest), F.lit("requests")),
        (events("login_events"), _kinds("status", failed_logins="error")),
        (events("order_events"), _kinds("action", orders="create", payments="pay")),
    ]
    return reduce(DataFrame.unionByName, [
        rows.select("ts", kind.alias("kind"), F.col("_marker").alias("marker")).withWatermark("ts", lateness) for rows, kind in kinds])


def run_shop_pulse_stream(
    sources: dict[str, DataFrame], out_dir: str, checkpoint: str, latest: Column, lateness: str = "10 minutes",
    interval: int = 300, trigger_available_now: bool = True,
) -> StreamingQuery:
    """Counts of each ``interval`` of seconds with any row, written once it is closed for all ``sources``."""
    counts = shop_events(sources, latest, lateness).groupBy(F.window("ts", f"{interval} seconds")).agg(
        F.count_if(~F.col("marker")).alias("rows"), *[F.count_if((F.col("kind") == name) & ~F.col("marker")).alias(name) for name in COUNTS])
    closed = lambda batch: batch.where("rows > 0").select(F.col("window.start").alias("interval_start"), *COUNTS)
    return start_batches(counts, BatchSink(out_dir, {"result": closed}), checkpoint, trigger_available_now)


def shop_set_aside(sources: dict[str, DataFrame], latest: Column) -> DataFrame:
    """Malformed lines and rows with a wrong clock: ``source, position, value, reason``; events have no text."""
    found = {
        "behavior_lines": behavior_set_aside(sources["behavior_lines"], latest).withColumnRenamed("line_id", "seq"),
        "access_log_lines": access_log_set_aside(sources["access_log_lines"], latest).withColumnRenamed("line_id", "seq"),
        "login_events": events_set_aside(sources["login_events"], latest).withColumn("value", F.lit(None).cast("string")),
        "order_events": events_set_aside(sources["order_events"], latest).withColumn("value", F.lit(None).cast("string")),
    }
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("source"), F.col("seq").alias("position"), "value", "reason") for name, rows in found.items()])


def read_shop_pulse(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_output(spark, out_dir, PULSE)
