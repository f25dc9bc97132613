"""Order lifecycle jobs over ``order_events`` (``seq, order_id, action, time_s``).

Only actions equal to ``'create'`` or ``'pay'`` exactly take part in matching. Per order, rows
are ordered by ``(time_s, seq)``; each create is matched to the first later pay if it comes less
than 15 minutes after it, otherwise the create times out (also when input ends first).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import epoch_day, floor_seconds
from eventide.operators.batches import put_batch, read_batches
from eventide.operators.sequences import first_following
from eventide.plans.logins import first_delivery
from eventide.sources.tables import read_table

PAY_TIMEOUT = 900
SUCCESS = "Success"
TIMED_OUT = "Request-timed-out"
ORDER_COLUMNS = ["seq", "order_id", "action", "time_s"]
OUTCOME_COLUMNS = ["order_id", "create_seq", "create_time", "pay_seq", "pay_time", "status", "code"]

# Each create with its first later pay (by time, then seq), kept when less than 900 s later.
ORDER_MATCHES_CTE = """
WITH c AS (SELECT seq, order_id, time_s FROM order_events WHERE action = 'create'),
p AS (SELECT seq, order_id, time_s FROM order_events WHERE action = 'pay'),
cand AS (
  SELECT c.seq AS create_seq, p.seq AS pay_seq, p.time_s AS pt,
         row_number() OVER (PARTITION BY c.seq ORDER BY p.time_s, p.seq) AS rn
  FROM c JOIN p ON p.order_id = c.order_id AND (p.time_s > c.time_s OR (p.time_s = c.time_s AND p.seq > c.seq))),
m AS (SELECT c.order_id, c.seq AS create_seq, c.time_s AS ct,
             CASE WHEN x.pt - c.time_s < 900 THEN x.pay_seq END AS pay_seq,
             CASE WHEN x.pt - c.time_s < 900 THEN x.pt END AS pt
      FROM c LEFT JOIN (SELECT * FROM cand WHERE rn = 1) x ON x.create_seq = c.seq)"""

ORDER_OUTCOMES_SQL = ORDER_MATCHES_CTE + """
SELECT order_id, create_seq, make_timestamp(ct * 1000000) AS create_time, pay_seq,
       make_timestamp(pt * 1000000) AS pay_time,
       CASE WHEN pay_seq IS NULL THEN 'Request-timed-out' ELSE 'Success' END AS status,
       CASE WHEN pay_seq IS NULL THEN 1 ELSE 0 END::INTEGER AS code
FROM m"""

ORDER_OUTCOMES_HOURLY_SQL = ORDER_MATCHES_CTE + """
SELECT make_timestamp((ct - ((ct % 3600) + 3600) % 3600) * 1000000) AS hour_start, count(*) AS creates,
       count(pay_seq) AS successes, count(*) - count(pay_seq) AS timeouts
FROM m GROUP BY 1"""

ORPHAN_PAYMENTS_SQL = ORDER_MATCHES_CTE + """
SELECT p.seq, p.order_id, make_timestamp(p.time_s * 1000000) AS pay_time,
       CASE WHEN p.order_id IN (SELECT order_id FROM c) THEN 'unmatched' ELSE 'no_create' END AS reason
FROM p WHERE p.seq NOT IN (SELECT pay_seq FROM m WHERE pay_seq IS NOT NULL)"""

DUPLICATE_PAYMENTS_SQL = """
SELECT order_id, count(*) AS pays, make_timestamp(min(time_s) * 1000000) AS first_pay_time,
       make_timestamp(max(time_s) * 1000000) AS last_pay_time
FROM order_events WHERE action = 'pay' GROUP BY order_id HAVING count(*) >= 2"""

ORDER_EVENTS_DEDUP_SQL = """
SELECT min(seq) AS seq, order_id, action, time_s, count(*) AS copies
FROM order_events GROUP BY order_id, action, time_s"""


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_events").select(*ORDER_COLUMNS)


def is_action(value: str) -> Column:
    """Exact, case-sensitive action match (null for a null action; pushed into the scan)."""
    return F.col("action") == F.lit(value)


def outcomes(events: DataFrame, within: int = PAY_TIMEOUT) -> DataFrame:
    """One outcome per create: ``Success`` (code 0) with the first later pay if it is less than
    ``within`` seconds after, else ``Request-timed-out`` (code 1) with null pay columns."""
    matched = first_following(events, "order_id", is_action("create"), is_action("pay"), within, carry=[], sec_col="time_s")
    return outcome_columns(matched)


def outcome_columns(matched: DataFrame) -> DataFrame:
    """Outcome rows from ``first_following`` output over ``seq`` and ``time_s``."""
    paid = F.col("second_seq").isNotNull()
    return matched.select(
        "order_id",
        F.col("first_seq").alias("create_seq"),
        F.timestamp_seconds("first_time_s").alias("create_time"),
        F.col("second_seq").alias("pay_seq"),
        F.timestamp_seconds("second_time_s").alias("pay_time"),
        F.when(paid, F.lit(SUCCESS)).otherwise(F.lit(TIMED_OUT)).alias("status"),
        F.when(paid, F.lit(0)).otherwise(F.lit(1)).cast("int").alias("code"),
    )


def split_outcomes(results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Route outcomes to two outputs: (successes, timeouts)."""
    return results.where(F.col("code") == 0), results.where(F.col("code") == 1)


def write_outcomes(results: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write successes and timeouts as two tables, ``<path>/success`` and ``<path>/timeout``,
    from one computation of the outcomes (cached for the two writes)."""
    results = results.persist()
    try:
        successes, timeouts = split_outcomes(results)
        successes.write.mode(mode).parquet(f"{path}/success")
        timeouts.write.mode(mode).parquet(f"{path}/timeout")
    finally:
        results.unpersist()


def order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order creation with its payment outcome; ``split_outcomes`` routes them apart."""
    return outcomes(order_events(spark, data_dir))


def order_outcomes_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creates, successes and timeouts per UTC hour of creation."""
    return (
        outcomes(order_events(spark, data_dir))
        .groupBy(F.timestamp_seconds(floor_seconds(F.unix_seconds("create_time"), 3600)).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("creates"),
            F.count_if(F.col("code") == 0).alias("successes"),
            F.count_if(F.col("code") == 1).alias("timeouts"),
        )
    )


def order_pay_delay_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of create-to-pay delay per UTC day of creation, over
    orders paid in time. ``percentile_approx`` with ``accuracy`` 10,000 keeps every reported rank
    within n / 10,000 of the exact one."""
    paid = outcomes(order_events(spark, data_dir)).where(F.col("code") == 0).select(
        epoch_day(F.unix_seconds("create_time")).alias("day"),
        (F.unix_seconds("pay_time") - F.unix_seconds("create_time")).alias("delay"),
    )
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return paid.groupBy("day").agg(F.count(F.lit(1)).alias("successes"), q.alias("_q")).select(
        "day", "successes", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments that settle no creation: ``no_create`` when the order has no create at all,
    otherwise ``unmatched`` (too late, before the create, or a second payment)."""
    events = order_events(spark, data_dir)
    pays = events.where(is_action("pay")).select("seq", "order_id", "time_s")
    settled = outcomes(events).where(F.col("code") == 0).select(F.col("pay_seq").alias("seq")).distinct()
    created = events.where(is_action("create")).select("order_id").distinct().withColumn("_has_create", F.lit(True))
    orphans = pays.join(settled, "seq", "left_anti").join(created, "order_id", "left")
    return orphans.select(
        "seq",
        "order_id",
        F.timestamp_seconds("time_s").alias("pay_time"),
        F.when(F.col("_has_create"), F.lit("unmatched")).otherwise(F.lit("no_create")).alias("reason"),
    )


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with two or more payment rows, with the first and last payment times."""
    return (
        order_events(spark, data_dir)
        .where(is_action("pay"))
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("pays"), F.min("time_s").alias("_first"), F.max("time_s").alias("_last"))
        .where(F.col("pays") >= 2)
        .select("order_id", "pays", F.timestamp_seconds("_first").alias("first_pay_time"),
                F.timestamp_seconds("_last").alias("last_pay_time"))
    )


def order_events_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order events delivered more than once collapsed to their first delivery."""
    return first_delivery(order_events(spark, data_dir), ["order_id", "action", "time_s"])


ORDER_STATUS_SCHEMA = (
    "order_id bigint, events bigint, first_time timestamp, last_action string, last_time timestamp, last_seq bigint"
)

ORDER_STATUS_MERGE_SQL = """
WITH latest AS (
  SELECT order_id, action, time_s, seq,
         row_number() OVER (PARTITION BY order_id ORDER BY time_s DESC, seq DESC) AS rn
  FROM order_events WHERE action IS NOT NULL),
totals AS (
  SELECT order_id, count(*) AS events, make_timestamp(min(time_s) * 1000000) AS first_time
  FROM order_events GROUP BY order_id)
SELECT t.order_id, t.events, t.first_time, l.action AS last_action,
       make_timestamp(l.time_s * 1000000) AS last_time, l.seq AS last_seq
FROM totals t LEFT JOIN latest l ON l.order_id = t.order_id AND l.rn = 1"""


def _latest(action: str, time_col: str, seq_col: str):
    ordered = F.struct(F.col(time_col).alias("t"), F.col(seq_col).alias("s"), F.col(action).alias("a"))
    return F.max(F.when(F.col(action).isNotNull(), ordered))


def _status_columns():
    return [
        F.col("_latest.a").alias("last_action"),
        F.col("_latest.t").alias("last_time"),
        F.col("_latest.s").alias("last_seq"),
    ]


def order_status(events: DataFrame) -> DataFrame:
    """Per order: rows, first event time, and the latest row (by time, then seq) with a
    non-null action."""
    per_order = events.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.timestamp_seconds(F.min("time_s")).alias("first_time"),
        _latest("action", "time_s", "seq").alias("_latest"),
    )
    return per_order.select("order_id", "events", "first_time", *_status_columns()).withColumn(
        "last_time", F.timestamp_seconds("last_time")
    )


def merge_order_status(spark: SparkSession, table_path: str, batch_id: str, events: DataFrame) -> None:
    """Add one batch of order events to the stored order states; a batch merged before changes nothing."""
    put_batch(order_status(events), table_path, batch_id)


def read_order_status(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored state of each order over all batches: an older batch never replaces a newer latest row."""
    merged = read_batches(spark, table_path, ORDER_STATUS_SCHEMA).groupBy("order_id").agg(
        F.sum("events").alias("events"),
        F.min("first_time").alias("first_time"),
        _latest("last_action", "last_time", "last_seq").alias("_latest"),
    )
    return merged.select("order_id", "events", "first_time", *_status_columns())
