"""Login security jobs over ``login_events`` (``seq, user_id, ip, status, time_s``).

A failure is a row whose status equals ``'error'`` exactly; ``'ERROR'``, ``'error '``, ``'fail'``
and null are not failures. Event time is ``time_s`` (epoch seconds); ``seq`` is the delivery
position and only breaks ties between equal times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import epoch_day, floor_seconds, ts_seconds
from eventide.operators.graph import connected_components
from eventide.operators.sequences import burst_flushes, first_following, next_pairs, rolling_counts
from eventide.plans.clickstream import VALID_BEHAVIOR_ROWS_CTE
from eventide.sources.behavior import behavior_events
from eventide.sources.tables import read_table

ALERT_MESSAGE = "Exists danger behavior!!!"
LOGIN_COLUMNS = ["seq", "user_id", "ip", "status", "time_s"]

EVENT_FILTER_SQL = """
SELECT seq, user_id, ip, status, time_s FROM login_events WHERE status = 'error'"""

LOGIN_BURST_ALERTS_SQL = """
WITH f AS (SELECT seq, user_id, time_s AS s FROM login_events WHERE status = 'error'),
fl AS (SELECT a.seq, a.user_id, min(b.s) + 5 AS flush
       FROM f a JOIN f b ON b.user_id = a.user_id AND b.s BETWEEN a.s - 5 AND a.s
       GROUP BY a.seq, a.user_id)
SELECT user_id, make_timestamp(flush * 1000000) AS flush_time, count(*) AS cnt, 1::INTEGER AS code,
       'error' AS status, 'Exists danger behavior!!!' AS message
FROM fl GROUP BY user_id, flush HAVING count(*) >= 5"""

LOGIN_CONSECUTIVE_ALERTS_SQL = """
SELECT user_id, seq AS first_seq, make_timestamp(time_s * 1000000) AS first_time, nseq AS second_seq,
       make_timestamp(ns * 1000000) AS second_time, 500::INTEGER AS code, 'error' AS status,
       'Exists danger behavior!!!' AS message
FROM (SELECT *, lead(seq) OVER w AS nseq, lead(time_s) OVER w AS ns, lead(status) OVER w AS nstatus
      FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY time_s, seq))
WHERE status = 'error' AND nstatus = 'error' AND ns - time_s < 5"""

LOGIN_FAILURE_ROLLING_ALERTS_SQL = """
WITH f AS (SELECT user_id, time_s AS s FROM login_events WHERE status = 'error'),
t AS (SELECT DISTINCT user_id, s FROM f)
SELECT t.user_id, make_timestamp(t.s * 1000000) AS alert_time, count(*) AS cnt
FROM t JOIN f ON f.user_id = t.user_id AND f.s > t.s - 5 AND f.s <= t.s
GROUP BY t.user_id, t.s HAVING count(*) >= 5"""

LOGIN_FAIL_THEN_SUCCESS_SQL = """
WITH e AS (SELECT * FROM login_events WHERE status IN ('error', 'success')),
cand AS (
  SELECT a.user_id, a.seq AS error_seq, a.time_s AS et, b.seq AS success_seq, b.time_s AS st, b.ip AS success_ip,
         row_number() OVER (PARTITION BY a.seq ORDER BY b.time_s, b.seq) AS rn
  FROM e a JOIN e b ON b.user_id = a.user_id AND b.status = 'success'
   AND (b.time_s > a.time_s OR (b.time_s = a.time_s AND b.seq > a.seq))
  WHERE a.status = 'error')
SELECT user_id, error_seq, make_timestamp(et * 1000000) AS error_time, success_seq,
       make_timestamp(st * 1000000) AS success_time, success_ip
FROM cand WHERE rn = 1 AND st - et < 300"""

LOGIN_HOURLY_OUTCOMES_SQL = """
SELECT make_timestamp((time_s - ((time_s % 3600) + 3600) % 3600) * 1000000) AS hour_start, status,
       count(*) AS attempts, count(DISTINCT user_id) AS users
FROM login_events GROUP BY 1, 2"""

USER_LOGIN_IP_FANOUT_SQL = """
SELECT make_timestamp((time_s - ((time_s % 600) + 600) % 600) * 1000000) AS window_start, user_id,
       count(*) AS failures, count(DISTINCT CASE WHEN ip <> '' THEN ip END) AS ips
FROM login_events WHERE status = 'error' GROUP BY 1, 2
HAVING count(DISTINCT CASE WHEN ip <> '' THEN ip END) >= 3"""

LOGIN_EVENTS_DEDUP_SQL = """
SELECT min(seq) AS seq, user_id, ip, status, time_s, count(*) AS copies
FROM login_events GROUP BY user_id, ip, status, time_s"""

IP_FAILURE_SPREAD_SQL = """
SELECT CAST(make_timestamp((time_s - ((time_s % 86400) + 86400) % 86400) * 1000000) AS DATE) AS day, ip,
       count(*) AS failures, count(DISTINCT user_id) AS users
FROM login_events WHERE status = 'error' AND ip IS NOT NULL AND ip <> ''
GROUP BY 1, 2 HAVING count(DISTINCT user_id) >= 3"""


def logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "login_events").select(*LOGIN_COLUMNS)


def is_status(value: str) -> Column:
    """Exact, case-sensitive status match. A null status gives null, which a filter drops and
    a count skips, and the predicate stays simple enough to be pushed into the Parquet scan."""
    return F.col("status") == F.lit(value)


def event_filter(spark: SparkSession, data_dir: str, status: str = "error") -> DataFrame:
    """Login attempts whose status equals ``status`` exactly, all columns unchanged."""
    return logins(spark, data_dir).where(is_status(status))


def _alert_columns(code: int) -> list[Column]:
    return [
        F.lit(code).cast("int").alias("code"),
        F.lit("error").alias("status"),
        F.lit(ALERT_MESSAGE).alias("message"),
    ]


def burst_alerts(attempts: DataFrame, within: int = 5, min_count: int = 5) -> DataFrame:
    """Failures buffered per user and emptied by flush timers ``within`` seconds after each
    failure; one alert per flush holding at least ``min_count`` failures."""
    failures = attempts.where(is_status("error"))
    flushes = burst_flushes(failures, "user_id", within, min_count, sec_col="time_s")
    return burst_alert_columns(flushes)


def burst_alert_columns(flushes: DataFrame) -> DataFrame:
    """Alert rows from ``burst_flushes`` output."""
    return flushes.select(
        "user_id", F.timestamp_seconds("flush_sec").alias("flush_time"), "cnt", *_alert_columns(1)
    )


def login_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose failures pile up to 5 or more before a 5-second flush timer empties them."""
    return burst_alerts(logins(spark, data_dir))


def consecutive_alerts(attempts: DataFrame, within: int = 5) -> DataFrame:
    """A failure immediately followed, in (time, seq) order, by another failure less than
    ``within`` seconds later; any other row in between breaks the pair."""
    pairs = next_pairs(
        attempts, "user_id", is_status("error"), is_status("error"), within, carry=[], sec_col="time_s"
    )
    return consecutive_alert_columns(pairs)


def consecutive_alert_columns(pairs: DataFrame) -> DataFrame:
    """Alert rows from ``next_pairs`` output over ``seq`` and ``time_s``."""
    return pairs.select(
        "user_id",
        F.col("first_seq"),
        F.timestamp_seconds("first_time_s").alias("first_time"),
        F.col("second_seq"),
        F.timestamp_seconds("second_time_s").alias("second_time"),
        *_alert_columns(500),
    )


def login_consecutive_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failure whose very next attempt is another failure less than 5 seconds later."""
    return consecutive_alerts(logins(spark, data_dir))


def login_failure_rolling_alerts(spark: SparkSession, data_dir: str, within: int = 5, min_count: int = 5) -> DataFrame:
    """Each second at which a user has had ``min_count`` or more failures in the last ``within``
    seconds (end included): a rolling alternative to the flush timer."""
    failures = logins(spark, data_dir).where(is_status("error"))
    counted = rolling_counts(failures, "user_id", within, min_count, sec_col="time_s")
    return counted.select("user_id", F.timestamp_seconds("time_s").alias("alert_time"), "cnt")


def login_fail_then_success(spark: SparkSession, data_dir: str, within: int = 300) -> DataFrame:
    """Failures followed by the account's next successful login less than ``within`` seconds
    later, other attempts in between skipped: a sign of a guessed password."""
    matched = first_following(
        logins(spark, data_dir), "user_id", is_status("error"), is_status("success"), within,
        carry=["ip"], sec_col="time_s",
    ).where(F.col("second_seq").isNotNull())
    return matched.select(
        "user_id",
        F.col("first_seq").alias("error_seq"),
        F.timestamp_seconds("first_time_s").alias("error_time"),
        F.col("second_seq").alias("success_seq"),
        F.timestamp_seconds("second_time_s").alias("success_time"),
        F.col("second_ip").alias("success_ip"),
    )


def login_hourly_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts and distinct accounts per UTC hour and exact status value (null included)."""
    per_user = (
        logins(spark, data_dir)
        .groupBy(F.timestamp_seconds(floor_seconds(F.col("time_s"), 3600)).alias("hour_start"), "status", "user_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_user.groupBy("hour_start", "status").agg(F.sum("_n").alias("attempts"), F.count(F.lit(1)).alias("users"))


def user_login_ip_fanout(spark: SparkSession, data_dir: str, window: int = 600, min_ips: int = 3) -> DataFrame:
    """Accounts whose failures in a ``window``-second tumbling window come from ``min_ips`` or
    more distinct addresses (null and empty addresses ignored)."""
    per_ip = (
        logins(spark, data_dir)
        .where(is_status("error"))
        .groupBy(F.timestamp_seconds(floor_seconds(F.col("time_s"), window)).alias("window_start"), "user_id", "ip")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_ip.groupBy("window_start", "user_id")
        .agg(F.sum("_n").alias("failures"), F.count_if(F.col("ip").isNotNull() & (F.col("ip") != "")).alias("ips"))
        .where(F.col("ips") >= min_ips)
    )


def ip_failure_spread(spark: SparkSession, data_dir: str, min_users: int = 3) -> DataFrame:
    """Addresses whose failures hit ``min_users`` or more accounts in a UTC day."""
    per_user = (
        logins(spark, data_dir)
        .where(is_status("error") & F.col("ip").isNotNull() & (F.col("ip") != ""))
        .groupBy(epoch_day(F.col("time_s")).alias("day"), "ip", "user_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_user.groupBy("day", "ip")
        .agg(F.sum("_n").alias("failures"), F.count(F.lit(1)).alias("users"))
        .where(F.col("users") >= min_users)
    )


def first_delivery(rows: DataFrame, identity: list[str], seq_col: str = "seq") -> DataFrame:
    """Collapse rows equal in ``identity`` (null equals null) to the one with the smallest
    ``seq_col``, unchanged, plus ``copies``."""
    others = [c for c in rows.columns if c not in identity and c != seq_col]
    first = F.min(F.struct(F.col(seq_col), *[F.col(c) for c in others])).alias("_first")
    grouped = rows.groupBy(*identity).agg(first, F.count(F.lit(1)).alias("copies"))
    return grouped.select(
        *[F.col(f"_first.{c}").alias(c) if c == seq_col or c in others else F.col(c) for c in rows.columns],
        "copies",
    )


def login_events_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login attempts delivered more than once collapsed to their first delivery."""
    return first_delivery(logins(spark, data_dir), ["user_id", "ip", "status", "time_s"])


def shared_ip_user_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts linked, directly or through others, by logging in from the same address.

    Users and addresses form a bipartite graph; its connected components are found by min-label
    propagation on Spark. Only clusters of two or more users are reported.
    """
    edges = (
        logins(spark, data_dir)
        .where(F.col("ip").isNotNull() & (F.col("ip") != ""))
        .select("user_id", "ip")
        .distinct()
    )
    labels = connected_components(edges, "user_id", "ip")
    sized = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        labels.join(sized, "label")
        .where(F.col("cluster_size") >= 2)
        .select("user_id", F.col("label").alias("cluster_id"), "cluster_size")
    )


def purchases_after_login_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases on accounts that had a burst of failed logins before, with the latest such burst.

    Accounts are cut into days: the latest burst of earlier days is carried over, so a busy account
    is never put in order in one task.
    """
    alerts = login_burst_alerts(spark, data_dir).select("user_id", ts_seconds(F.col("flush_time")).alias("sec"), "cnt")
    buys = behavior_events(read_table(spark, data_dir, "behavior_lines")).where(F.col("behavior") == "buy")
    exposed = buys.join(alerts.select("user_id").distinct(), "user_id", "left_semi").select("line_id", "user_id", "item_id", "sec")
    rows = exposed.unionByName(alerts, allowMissingColumns=True).select(
        "*", floor_seconds(F.col("sec"), 86400).alias("day"), F.when(F.col("cnt").isNotNull(), F.struct("sec", "cnt")).alias("alert"))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("user_id", "day").agg(F.max("alert").alias("alert")).select(
        "user_id", "day", F.max("alert").over(earlier).alias("carried"))
    so_far = Window.partitionBy("user_id", "day").orderBy("sec").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.coalesce("latest", "carried")
    return (rows.withColumn("latest", F.max("alert").over(so_far)).where(F.col("line_id").isNotNull())
            .join(carried, ["user_id", "day"]).withColumn("latest", latest).where(F.col("latest").isNotNull())
            .select(F.col("line_id").alias("buy_line_id"), "user_id", "item_id", F.timestamp_seconds("sec").alias("buy_time"),
                    F.timestamp_seconds("latest.sec").alias("alert_time"), F.col("latest.cnt").alias("failures")))


PURCHASES_AFTER_LOGIN_ATTACK_SQL = VALID_BEHAVIOR_ROWS_CTE + f"""
SELECT b.line_id AS buy_line_id, b.user_id, b.item_id, b.ts AS buy_time, a.flush_time AS alert_time, a.cnt AS failures
FROM behavior_rows b ASOF JOIN ({LOGIN_BURST_ALERTS_SQL}) a ON b.user_id = a.user_id AND b.ts >= a.flush_time
WHERE b.behavior = 'buy'"""
