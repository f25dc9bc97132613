"""Web access log jobs: hot URLs and client IPs in sliding windows, traffic series, bursts,
sketches and data-quality reports, all from raw ``access_log_lines`` (``line_id, value``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import epoch_day, floor_seconds, ts_seconds
from eventide.operators.counts import events_and_distinct
from eventide.operators.reports import leaderboard, url_report_line
from eventide.operators.windows import sliding_counts, sliding_counts_distinct, window_top_n
from eventide.plans.clickstream import dedup_lines
from eventide.sources.access_log import access_log_quarantine as quarantine_lines
from eventide.sources.access_log import parse_access_log, requests
from eventide.sources.tables import read_table

# Valid access log lines in DuckDB SQL over an ``access_log_lines`` view: split at single
# spaces, at least 7 fields, field 4 a strict dd/MM/yyyy:HH:mm:ss time read as UTC.
VALID_REQUEST_ROWS_CTE = r"""
WITH al_split AS (
  SELECT line_id, value, string_split(value, ' ') AS f FROM access_log_lines
), request_rows AS (
  SELECT line_id, f[1] AS ip, f[2] AS "user", f[6] AS method, f[7] AS url,
         epoch(try_strptime(f[4], '%d/%m/%Y:%H:%M:%S'))::BIGINT AS sec
  FROM al_split
  WHERE len(f) >= 7
    AND regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL
    AND substr(f[4], 18, 2)::INTEGER < 60
)"""

ACCESS_LOG_INGEST_SQL = VALID_REQUEST_ROWS_CTE + """
SELECT line_id, ip, "user", make_timestamp(sec * 1000000) AS ts, method, url FROM request_rows"""

ACCESS_LOG_QUARANTINE_SQL = VALID_REQUEST_ROWS_CTE + """
SELECT a.line_id, a.value,
       CASE WHEN a.value = '' THEN 'empty'
            WHEN len(string_split(a.value, ' ')) < 7 THEN 'too_few_fields'
            ELSE 'bad_time' END AS reason
FROM access_log_lines a ANTI JOIN request_rows r ON a.line_id = r.line_id"""


def _window_top_sql(key: str, size: int, slide: int, n: int) -> str:
    return VALID_REQUEST_ROWS_CTE + f"""
, counts AS (
  SELECT sec - ((sec % {slide}) + {slide}) % {slide} + {slide} * g.i AS end_s, {key}, count(*) AS cnt
  FROM request_rows, range(1, {size // slide + 1}) AS g(i)
  WHERE method = 'GET' GROUP BY 1, 2)
SELECT make_timestamp(end_s * 1000000) AS window_end, {key}, cnt, rank::INTEGER AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, {key}) AS rank FROM counts)
WHERE rank <= {n}"""


HOT_URLS_SQL = _window_top_sql("url", 60, 5, 5)
HOT_IPS_SQL = _window_top_sql("ip", 60, 5, 5)
DAILY_TOP_URLS_SQL = _window_top_sql("url", 86400, 7200, 10)

URL_WINDOW_COUNTS_SQL = VALID_REQUEST_ROWS_CTE + """
SELECT make_timestamp((sec - ((sec % 5) + 5) % 5 + 5 * g.i) * 1000000) AS window_end, url, count(*) AS cnt
FROM request_rows, range(1, 13) AS g(i) WHERE method = 'GET' GROUP BY 1, 2"""

URL_METHOD_HOURLY_SQL = VALID_REQUEST_ROWS_CTE + """
SELECT make_timestamp((sec - ((sec % 3600) + 3600) % 3600) * 1000000) AS hour_start, method,
       count(*) AS requests, count(DISTINCT url) AS urls, count(DISTINCT ip) AS ips
FROM request_rows GROUP BY 1, 2"""

IP_REQUEST_BURSTS_SQL = VALID_REQUEST_ROWS_CTE + """
SELECT make_timestamp((sec - ((sec % 5) + 5) % 5 + 5 * g.i) * 1000000) AS window_end, ip,
       count(*) AS cnt, count(DISTINCT url) AS urls
FROM request_rows, range(1, 13) AS g(i) WHERE method = 'GET' GROUP BY 1, 2 HAVING count(*) >= 20"""

ACCESS_LOG_DEDUP_SQL = """
SELECT value, min(line_id) AS first_line_id, count(*) AS copies FROM access_log_lines GROUP BY value"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log_lines").select("line_id", "value")


def _gets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid GET requests with ``sec``, the request time in epoch seconds."""
    parsed = parse_access_log(_lines(spark, data_dir))
    return parsed.where(F.col("reason").isNull() & (F.col("method") == "GET")).withColumn("sec", ts_seconds(F.col("ts")))


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests(_lines(spark, data_dir)).withColumn("sec", ts_seconds(F.col("ts")))


def access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed request rows of every valid access log line, keyed by ``line_id``."""
    return requests(_lines(spark, data_dir))


def access_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed access log line with its text and reason."""
    return quarantine_lines(_lines(spark, data_dir))


def top_requested(gets: DataFrame, key: str, size: int = 60, slide: int = 5, n: int = 5) -> DataFrame:
    """Top ``n`` values of ``key`` by GET count per sliding window."""
    return window_top_n(sliding_counts(gets, key, size, slide), key, n)


def hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 5 seconds, the 5 URLs with the most GET requests in the minute ending then."""
    return top_requested(_gets(spark, data_dir), "url")


def hot_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 5 seconds, the 5 client IPs with the most GET requests in the minute ending then."""
    return top_requested(_gets(spark, data_dir), "ip")


def daily_top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 most requested URLs of each one-day window, windows starting every 2 hours."""
    return top_requested(_gets(spark, data_dir), "url", size=86400, slide=7200, n=10)


def url_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full table behind ``hot_urls``: GETs per URL in every 1 min window sliding by 5 s."""
    return sliding_counts(_gets(spark, data_dir), "url", 60, 5)


def hot_urls_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 GET URLs per minute window with ``est_cnt``. The counts are exact, which meets
    any error bound; memory per window stays bounded because the ranking keeps only the top rows
    per window on each side of the shuffle."""
    ranked = hot_urls(spark, data_dir)
    return ranked.select("window_end", "url", F.col("cnt").cast("double").alias("est_cnt"), "rank")


def hot_urls_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hot URLs ranking as one text leaderboard per window (ranks from 1, 21-character rules)."""
    return leaderboard(hot_urls(spark, data_dir), url_report_line(), 21, False)


def url_method_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, distinct URLs and distinct IPs per UTC hour and exact method text."""
    return (
        _requests(spark, data_dir)
        .groupBy(F.timestamp_seconds(floor_seconds(F.col("sec"), 3600)).alias("hour_start"), "method")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("url").alias("urls"), F.count_distinct("ip").alias("ips"))
    )


def ip_request_bursts(spark: SparkSession, data_dir: str, min_requests: int = 20) -> DataFrame:
    """Client IPs with at least ``min_requests`` GETs in a 1 min window sliding by 5 s."""
    counted = sliding_counts_distinct(_gets(spark, data_dir), "ip", "url", 60, 5, min_count=min_requests)
    return counted.select("window_end", "ip", "cnt", F.col("distinct").alias("urls"))


def url_distinct_ips_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """GETs and distinct client IPs per URL and UTC day, counted exactly in two levels."""
    keys = {"day": epoch_day(F.col("sec")), "url": F.col("url")}
    return events_and_distinct(_gets(spark, data_dir), keys, "ip", "requests", "ips_estimate")


def failing_urls_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and URL with errors: requests with a status, and those answered with 4xx and 5xx."""
    status = F.col("status")
    answered = parse_access_log(_lines(spark, data_dir)).where(F.col("reason").isNull() & status.isNotNull())
    return (
        answered.groupBy(epoch_day(ts_seconds(F.col("ts"))).alias("day"), "url")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(status.between(400, 499)).alias("client_errors"),
            F.count_if(status.between(500, 599)).alias("server_errors"),
        )
        .where("client_errors + server_errors > 0")
    )


FAILING_URLS_DAILY_SQL = r"""
WITH al_split AS (SELECT string_split(value, ' ') AS f FROM access_log_lines),
answered AS (
  SELECT f[7] AS url, f[8]::INTEGER AS status, try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS ts
  FROM al_split
  WHERE len(f) >= 8 AND regexp_full_match(f[8], '[0-9]{3}')
    AND regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND substr(f[4], 18, 2)::INTEGER < 60)
SELECT ts::DATE AS day, url, count(*) AS requests,
       count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors
FROM answered WHERE ts IS NOT NULL GROUP BY 1, 2
HAVING count(*) FILTER (status BETWEEN 400 AND 599) > 0"""


def access_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse repeated access log lines, keeping the first ``line_id`` and the number of copies."""
    return dedup_lines(_lines(spark, data_dir))


HOT_URLS_REPORT_SQL = "WITH ranked AS (" + HOT_URLS_SQL + """)
SELECT window_end,
       repeat('=', 21) || chr(10) || 'Time: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('No' || rank || ': URL: ' || url || ' Views: ' || cnt || chr(10), '' ORDER BY rank)
       || repeat('=', 21) || chr(10) AS report
FROM ranked GROUP BY window_end"""
