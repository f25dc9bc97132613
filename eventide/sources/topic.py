"""Behaviour records on a message topic, in the record layout topic readers return
(``topic, partition, offset, timestamp, timestamp_type, key, value``).

The decoding functions work on any DataFrame with that layout: a batch read of the topic, a
stream from ``read_topic_stream``, or a table of stored records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.sources.behavior import parse_behavior_lines

DEFAULT_TOPIC = "hotitems"
TOPIC_ROW_COLUMNS = [
    "partition", "offset", "user_id", "item_id", "category_id", "behavior", "ts", "record_time",
]
TOPIC_QUARANTINE_COLUMNS = ["partition", "offset", "value", "reason"]


def decode_records(records: DataFrame) -> DataFrame:
    """Decode values as UTF-8 and parse them as behaviour lines with every field trimmed.

    Adds the typed fields, ``record_time`` (the record timestamp) and ``reason``: null for a
    valid record, ``null_value``, ``bad_utf8`` or a behaviour-line reason otherwise.
    """
    text = F.when(F.is_valid_utf8(F.col("value").cast("string")), F.col("value").cast("string"))
    decoded = records.select(
        "partition", "offset", F.col("timestamp").alias("record_time"), F.col("value").alias("raw_value"),
        text.alias("text"),
    )
    parsed = parse_behavior_lines(decoded, trim=True, value_col="text")
    reason = (
        F.when(F.col("raw_value").isNull(), F.lit("null_value"))
        .when(F.col("text").isNull(), F.lit("bad_utf8"))
        .otherwise(F.col("reason"))
    )
    return parsed.withColumn("reason", reason)


def topic_rows(records: DataFrame) -> DataFrame:
    """Typed behaviour rows of the valid records, keyed by (partition, offset)."""
    return decode_records(records).where(F.col("reason").isNull()).select(*TOPIC_ROW_COLUMNS)


def topic_quarantine(records: DataFrame) -> DataFrame:
    """Null and malformed records with partition, offset, the raw value and the reason."""
    return (
        decode_records(records)
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", F.col("raw_value").alias("value"), "reason")
    )


def encode_records(lines: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """One keyless record per line: ``line_id, topic, key (null), value`` with the line's exact
    UTF-8 bytes (no trimming, no validation, no line feed added)."""
    return lines.select(
        "line_id",
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
    )


def read_topic_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest"
) -> DataFrame:
    """Subscribe to ``topic``; progress is committed through the query's checkpoint, so a
    restart resumes after the last processed offsets. Needs the Spark Kafka connector."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
        .load()
    )


def publish_records(records: DataFrame, bootstrap_servers: str) -> None:
    """Write ``topic, key, value`` records to the broker as a distributed batch write; every
    record is delivered at least once (the producer retries, tasks are re-run on failure)."""
    (
        records.select("topic", "key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("kafka.acks", "all")
        .save()
    )


def publish_stream(
    lines: DataFrame, bootstrap_servers: str, checkpoint: str, topic: str = DEFAULT_TOPIC, writer_format: str = "kafka", **options: str,
) -> StreamingQuery:
    """Publish a stream of lines (``line_id, value``) until all that is there has been written.

    The checkpoint records which lines the broker has acknowledged: started again with the same folder, the job
    goes on after them. A batch that was cut off is sent again, so every line arrives at least once.
    ``options`` are those of the writer. Needs the Spark Kafka connector.
    """
    return (
        encode_records(lines, topic).select("topic", "key", "value")
        .writeStream.format(writer_format)
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("kafka.acks", "all")
        .option("checkpointLocation", checkpoint)
        .options(**options)
        .trigger(availableNow=True)
        .start()
    )
