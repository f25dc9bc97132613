"""Jobs over behaviour records consumed from a topic: typed ingest, hot items, delivery lag,
and publishing behaviour lines as records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import floor_seconds
from eventide.plans.clickstream import top_items
from eventide.sources.tables import read_table
from eventide.sources.topic import DEFAULT_TOPIC, decode_records, encode_records, topic_quarantine, topic_rows

# Valid topic records in DuckDB SQL over a ``behavior_topic`` view: values decoded as UTF-8,
# split on commas, the first five fields trimmed of spaces, tabs, CR and LF.
VALID_TOPIC_ROWS_CTE = r"""
WITH tp_split AS (
  SELECT "partition", "offset", "timestamp" AS record_time, string_split(decode(value), ',') AS f
  FROM behavior_topic WHERE value IS NOT NULL
), tp_trim AS (
  SELECT "partition", "offset", record_time, len(f) AS nf,
         [trim(x, ' ' || chr(9) || chr(13) || chr(10)) FOR x IN f[1:5]] AS t
  FROM tp_split
), topic_rows AS (
  SELECT "partition", "offset", record_time,
    CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(t[2], '[+-]?[0-9]+') THEN TRY_CAST(t[2] AS BIGINT) END AS item_id,
    CASE WHEN regexp_full_match(t[3], '[+-]?[0-9]+') THEN TRY_CAST(t[3] AS INTEGER) END AS category_id,
    t[4] AS behavior,
    CASE WHEN regexp_full_match(t[5], '[+-]?[0-9]+') THEN TRY_CAST(t[5] AS BIGINT) END AS sec
  FROM tp_trim WHERE nf >= 5
), valid_topic_rows AS (
  SELECT * FROM topic_rows
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
    AND sec BETWEEN -9223372036854 AND 9223372036854
)"""

BEHAVIOR_TOPIC_INGEST_SQL = VALID_TOPIC_ROWS_CTE + """
SELECT "partition", "offset", user_id, item_id, category_id, behavior, make_timestamp(sec * 1000000) AS ts,
       record_time::TIMESTAMP AS record_time
FROM valid_topic_rows"""

HOT_ITEMS_FROM_TOPIC_SQL = VALID_TOPIC_ROWS_CTE + """
, counts AS (
  SELECT sec - ((sec % 300) + 300) % 300 + 300 * g.i AS end_s, item_id, count(*) AS cnt
  FROM valid_topic_rows, range(1, 13) AS g(i) WHERE behavior = 'pv' GROUP BY 1, 2)
SELECT make_timestamp(end_s * 1000000) AS window_end, item_id, cnt, rank::INTEGER AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, item_id) AS rank FROM counts)
WHERE rank <= 3"""

TOPIC_DELIVERY_LAG_SQL = VALID_TOPIC_ROWS_CTE + """
, hours AS (
  SELECT "partition", epoch_us("timestamp") // 3600000000 AS h, count(*) AS records,
         count(*) - count(value) AS null_values
  FROM behavior_topic GROUP BY 1, 2
), lags AS (
  SELECT "partition", epoch_us(record_time) // 3600000000 AS h, count(*) AS valid,
         max((epoch_us(record_time) - sec * 1000000) / 1000000.0) AS max_lag_s,
         count(*) FILTER (WHERE epoch_us(record_time) - sec * 1000000 > 60000000) AS over_60s
  FROM valid_topic_rows GROUP BY 1, 2
)
SELECT h."partition", make_timestamp(h.h * 3600000000) AS hour_start, h.records, h.null_values,
       coalesce(l.valid, 0) AS valid, l.max_lag_s::DOUBLE AS max_lag_s, coalesce(l.over_60s, 0) AS over_60s
FROM hours h LEFT JOIN lags l ON l."partition" = h."partition" AND l.h = h.h"""

BEHAVIOR_TOPIC_PUBLISH_SQL = """
SELECT line_id, 'hotitems' AS topic, NULL::BLOB AS key, encode(value) AS value FROM behavior_lines"""


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behavior_topic")


def behavior_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed behaviour rows, one per valid record, keyed by (partition, offset)."""
    return topic_rows(_records(spark, data_dir))


def behavior_topic_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and malformed topic records with partition, offset, raw value and reason."""
    return topic_quarantine(_records(spark, data_dir))


def hot_items_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot items (1 h windows every 5 min, top 3) from topic records with trimmed fields."""
    rows = decode_records(_records(spark, data_dir)).where(F.col("reason").isNull() & (F.col("behavior") == "pv"))
    return top_items(rows)


def topic_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition and UTC hour of the record timestamp: records, null values, valid records,
    and how far the record timestamp trailed the event time (max and count above 60 s)."""
    decoded = decode_records(_records(spark, data_dir))
    valid = F.col("reason").isNull()
    lag = (F.unix_micros("record_time") - F.col("sec") * 1_000_000) / F.lit(1_000_000.0)
    return (
        decoded.groupBy(
            "partition",
            F.timestamp_seconds(floor_seconds(F.unix_seconds("record_time"), 3600)).alias("hour_start"),
        )
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("raw_value").isNull()).alias("null_values"),
            F.count_if(valid).alias("valid"),
            F.max(F.when(valid, lag)).alias("max_lag_s"),
            F.count_if(valid & (lag > 60)).alias("over_60s"),
        )
    )


def behavior_topic_publish(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The records that publishing the behaviour file writes: one keyless record per line,
    valid or not. ``eventide.sources.topic.publish_records`` sends them to a broker."""
    return encode_records(read_table(spark, data_dir, "behavior_lines").select("line_id", "value"), topic)
