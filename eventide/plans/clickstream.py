"""Clickstream jobs over behaviour lines: hot items, per-window and per-day rankings, funnels,
traffic series, sessions and data-quality reports.

Every job starts from raw ``behavior_lines`` (``line_id, value``), parses them with the strict
five-field rule of :mod:`eventide.sources.behavior`, and never counts malformed lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import epoch_day, floor_seconds
from eventide.operators.batches import put_batch, read_batches
from eventide.operators.counts import events_and_distinct
from eventide.operators.reports import item_report_line, leaderboard
from eventide.operators.sequences import latest_preceding, sessions
from eventide.operators.watermarks import arrival_watermarks, plausible_end
from eventide.operators.windows import (
    sliding_counts,
    sliding_counts_distinct,
    top_n,
    window_growth,
    window_top_n,
)
from eventide.sources.behavior import behavior_events, behavior_quarantine as quarantine_lines, behaviors
from eventide.sources.tables import parts_for, read_table

HOUR = 3600
DAY = 86400

# Valid behaviour lines in DuckDB SQL over a ``behavior_lines`` view, shared by the SQL definitions
# queries below: five or more comma-separated fields, fields 1-3 and 5 strict whole numbers.
VALID_BEHAVIOR_ROWS_CTE = r"""
WITH bl_split AS (
  SELECT line_id, value, string_split(value, ',') AS f FROM behavior_lines
), bl_typed AS (
  SELECT line_id, value, len(f) AS nf, f[4] AS behavior,
    CASE WHEN regexp_full_match(f[1], '[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*')
         THEN TRY_CAST(trim(f[1], ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(f[2], '[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*')
         THEN TRY_CAST(trim(f[2], ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS item_id,
    CASE WHEN regexp_full_match(f[3], '[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*')
         THEN TRY_CAST(trim(f[3], ' ' || chr(9) || chr(13) || chr(10)) AS INTEGER) END AS category_id,
    CASE WHEN regexp_full_match(f[5], '[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*')
         THEN TRY_CAST(trim(f[5], ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS sec
  FROM bl_split
), behavior_rows AS (
  SELECT line_id, user_id, item_id, category_id, behavior, sec,
         make_timestamp(sec * 1000000) AS ts
  FROM bl_typed
  WHERE nf >= 5 AND user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
    AND sec BETWEEN -9223372036854 AND 9223372036854
)"""

BEHAVIOR_INGEST_SQL = VALID_BEHAVIOR_ROWS_CTE + """
SELECT line_id, user_id, item_id, category_id, behavior, ts FROM behavior_rows"""

BEHAVIOR_QUARANTINE_SQL = VALID_BEHAVIOR_ROWS_CTE + """
SELECT b.line_id, b.value,
       CASE WHEN b.value = '' THEN 'empty'
            WHEN len(string_split(b.value, ',')) < 5 THEN 'too_few_fields'
            ELSE 'bad_number' END AS reason
FROM behavior_lines b ANTI JOIN behavior_rows r ON b.line_id = r.line_id"""


def _window_top_sql(key: str, key_type: str, size: int, slide: int, n: int) -> str:
    return VALID_BEHAVIOR_ROWS_CTE + f"""
, counts AS (
  SELECT sec - ((sec % {slide}) + {slide}) % {slide} + {slide} * g.i AS end_s, {key}, count(*) AS cnt
  FROM behavior_rows, range(1, {size // slide + 1}) AS g(i)
  WHERE behavior = 'pv' GROUP BY 1, 2)
SELECT make_timestamp(end_s * 1000000) AS window_end, {key}::{key_type} AS {key}, cnt, rank::INTEGER AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, {key}) AS rank FROM counts)
WHERE rank <= {n}"""


HOT_ITEMS_SQL = _window_top_sql("item_id", "BIGINT", HOUR, 300, 3)
HOT_CATEGORIES_SQL = _window_top_sql("category_id", "INTEGER", HOUR, 300, 3)
DAILY_TOP_ITEMS_SQL = _window_top_sql("item_id", "BIGINT", DAY, 2 * HOUR, 10)

ITEM_WINDOW_COUNTS_SQL = VALID_BEHAVIOR_ROWS_CTE + """
SELECT make_timestamp((sec - ((sec % 300) + 300) % 300 + 300 * g.i) * 1000000) AS window_end, item_id,
       count(*) AS cnt
FROM behavior_rows, range(1, 13) AS g(i)
WHERE behavior = 'pv' GROUP BY 1, 2"""

HOURLY_BEHAVIOR_COUNTS_SQL = VALID_BEHAVIOR_ROWS_CTE + """
SELECT make_timestamp((sec - ((sec % 3600) + 3600) % 3600) * 1000000) AS hour_start, behavior,
       count(*) AS cnt, count(DISTINCT user_id) AS users
FROM behavior_rows GROUP BY 1, 2"""

HOURLY_UNIQUE_VISITORS_SQL = VALID_BEHAVIOR_ROWS_CTE + """
SELECT make_timestamp((sec - ((sec % 3600) + 3600) % 3600) * 1000000) AS hour_start,
       count(*) AS pv, count(DISTINCT user_id) AS uv
FROM behavior_rows WHERE behavior = 'pv' GROUP BY 1"""

ITEM_DAILY_FUNNEL_SQL = VALID_BEHAVIOR_ROWS_CTE + """
SELECT CAST(make_timestamp((sec - ((sec % 86400) + 86400) % 86400) * 1000000) AS DATE) AS day, item_id,
       count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'cart') AS cart,
       count(*) FILTER (WHERE behavior = 'fav') AS fav, count(*) FILTER (WHERE behavior = 'buy') AS buy
FROM behavior_rows WHERE behavior IN ('pv', 'cart', 'fav', 'buy') GROUP BY 1, 2"""

TOP_ITEMS_PER_CATEGORY_DAILY_SQL = VALID_BEHAVIOR_ROWS_CTE + """
, counts AS (
  SELECT CAST(make_timestamp((sec - ((sec % 86400) + 86400) % 86400) * 1000000) AS DATE) AS day,
         category_id, item_id, count(*) AS cnt
  FROM behavior_rows WHERE behavior = 'pv' GROUP BY 1, 2, 3)
SELECT day, category_id, item_id, cnt, rank::INTEGER AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY day, category_id ORDER BY cnt DESC, item_id) AS rank
      FROM counts)
WHERE rank <= 3"""

USER_DAILY_ACTIVITY_SQL = VALID_BEHAVIOR_ROWS_CTE + """
SELECT CAST(make_timestamp((sec - ((sec % 86400) + 86400) % 86400) * 1000000) AS DATE) AS day, user_id,
       count(*) AS events,
       count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'cart') AS cart,
       count(*) FILTER (WHERE behavior = 'fav') AS fav, count(*) FILTER (WHERE behavior = 'buy') AS buy,
       count(DISTINCT item_id) AS items
FROM behavior_rows GROUP BY 1, 2"""

TRENDING_ITEMS_SQL = VALID_BEHAVIOR_ROWS_CTE + """
, counts AS (
  SELECT sec - ((sec % 300) + 300) % 300 + 300 * g.i AS end_s, item_id, count(*) AS cnt
  FROM behavior_rows, range(1, 13) AS g(i)
  WHERE behavior = 'pv' GROUP BY 1, 2
), growth AS (
  SELECT c.end_s, c.item_id, c.cnt, coalesce(p.cnt, 0) AS prev_cnt, c.cnt - coalesce(p.cnt, 0) AS growth
  FROM counts c LEFT JOIN counts p ON p.item_id = c.item_id AND p.end_s = c.end_s - 3600
)
SELECT make_timestamp(end_s * 1000000) AS window_end, item_id, cnt, prev_cnt, growth, rank::INTEGER AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY growth DESC, item_id) AS rank
      FROM growth WHERE growth > 0)
WHERE rank <= 3"""

BOT_USERS_SQL = VALID_BEHAVIOR_ROWS_CTE + """
SELECT make_timestamp((sec - ((sec % 300) + 300) % 300 + 300 * g.i) * 1000000) AS window_end, user_id,
       count(*) AS cnt, count(DISTINCT item_id) AS items
FROM behavior_rows, range(1, 13) AS g(i)
WHERE behavior = 'pv' GROUP BY 1, 2 HAVING count(*) >= 100"""

ITEM_CATEGORY_CONFLICTS_SQL = VALID_BEHAVIOR_ROWS_CTE + """
SELECT item_id, list_sort(list(DISTINCT category_id)) AS categories, count(*) AS lines
FROM behavior_rows GROUP BY item_id HAVING count(DISTINCT category_id) >= 2"""

BEHAVIOR_DEDUP_SQL = """
SELECT value, min(line_id) AS first_line_id, count(*) AS copies FROM behavior_lines GROUP BY value"""

USER_SESSIONS_SQL = VALID_BEHAVIOR_ROWS_CTE + """
, marked AS (
  SELECT *, CASE WHEN sec - lag(sec) OVER (PARTITION BY user_id ORDER BY sec) <= 1800 THEN 0 ELSE 1 END AS new_s
  FROM behavior_rows
), numbered AS (
  SELECT *, sum(new_s) OVER (PARTITION BY user_id ORDER BY sec ROWS UNBOUNDED PRECEDING) AS sid FROM marked
)
SELECT user_id, make_timestamp(min(sec) * 1000000) AS session_start, make_timestamp(max(sec) * 1000000) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'buy') AS buys
FROM numbered GROUP BY user_id, sid"""

VIEW_TO_BUY_CONVERSIONS_SQL = VALID_BEHAVIOR_ROWS_CTE + """
SELECT b.line_id AS buy_line_id, b.user_id, b.item_id, b.ts AS buy_time,
       make_timestamp(max(v.sec) * 1000000) AS view_time, max(v.sec) IS NOT NULL AS converted
FROM behavior_rows b LEFT JOIN behavior_rows v
  ON v.user_id = b.user_id AND v.item_id = b.item_id AND v.behavior = 'pv'
 AND v.sec <= b.sec AND v.sec >= b.sec - 3600
WHERE b.behavior = 'buy'
GROUP BY b.line_id, b.user_id, b.item_id, b.ts"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behavior_lines").select("line_id", "value")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return behavior_events(_lines(spark, data_dir))


def _views(spark: SparkSession, data_dir: str) -> DataFrame:
    return _events(spark, data_dir).where(F.col("behavior") == "pv")


# ---------------------------------------------------------------- ingestion


def behavior_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed behaviour rows of every valid line, keyed by ``line_id``."""
    return behaviors(_lines(spark, data_dir))


def behavior_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed behaviour line with its text and reason; with ``behavior_ingest`` it
    accounts for every ``line_id`` exactly once."""
    return quarantine_lines(_lines(spark, data_dir))


# ---------------------------------------------------------------- window rankings


def top_items(views, size: int = HOUR, slide: int = 300, n: int = 3, key: str = "item_id") -> DataFrame:
    """Top ``n`` keys per sliding window from view rows with ``sec`` and ``key``."""
    return window_top_n(sliding_counts(views, key, size, slide), key, n)


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 5 minutes, the 3 most viewed items of the hour ending then."""
    return top_items(_views(spark, data_dir))


def hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 5 minutes, the 3 most viewed categories (as written on each line) of the last hour."""
    return top_items(_views(spark, data_dir), key="category_id")


def daily_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 most viewed items of each one-day window, windows starting every 2 hours."""
    return top_items(_views(spark, data_dir), size=DAY, slide=2 * HOUR, n=10)


def item_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full table behind ``hot_items``: views per item in every 1 h window sliding by 5 min."""
    return sliding_counts(_views(spark, data_dir), "item_id", HOUR, 300)


def trending_items(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Every 5 minutes, the ``n`` items whose last-hour views grew most over the hour before."""
    growth = window_growth(_views(spark, data_dir), "item_id", HOUR, 300).withColumn("window_end", F.timestamp_seconds("_end"))
    ranked = top_n(growth, "window_end", [F.col("growth").desc(), F.col("item_id").asc()], n)
    return ranked.select("window_end", "item_id", "cnt", "prev_cnt", "growth", "rank")


def bot_users(spark: SparkSession, data_dir: str, min_views: int = 100) -> DataFrame:
    """Users with at least ``min_views`` views in a 1 h window sliding by 5 min, with distinct items."""
    counted = sliding_counts_distinct(
        _views(spark, data_dir), "user_id", "item_id", HOUR, 300, min_count=min_views
    )
    return counted.select("window_end", "user_id", "cnt", F.col("distinct").alias("items"))


# ---------------------------------------------------------------- calendar series


def _hour_start(sec: str = "sec"):
    return F.timestamp_seconds(floor_seconds(F.col(sec), HOUR))


def hourly_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines and distinct users per UTC hour and exact behaviour text.

    Distinct users are counted in two exact aggregation levels (hour, behaviour, user) then
    (hour, behaviour), so no single task ever holds one hour's user set.
    """
    per_user = (
        _events(spark, data_dir)
        .select(_hour_start().alias("hour_start"), "behavior", "user_id")
        .groupBy("hour_start", "behavior", "user_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_user.groupBy("hour_start", "behavior").agg(
        F.sum("_n").alias("cnt"), F.count(F.lit(1)).alias("users")
    )


def hourly_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and distinct viewing users per UTC hour."""
    per_user = (
        _views(spark, data_dir)
        .select(_hour_start().alias("hour_start"), "user_id")
        .groupBy("hour_start", "user_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_user.groupBy("hour_start").agg(F.sum("_n").alias("pv"), F.count(F.lit(1)).alias("uv"))


def hourly_unique_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and distinct viewers per UTC hour.

    Counted exactly in two levels: a sketch misses a relative bound in hours with few viewers.
    """
    return events_and_distinct(_views(spark, data_dir), {"hour_start": _hour_start()}, "user_id", "pv", "uv_estimate")


def item_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, cart adds, favourites and purchases per item and UTC day."""
    kinds = ["pv", "cart", "fav", "buy"]
    return (
        _events(spark, data_dir)
        .where(F.col("behavior").isin(kinds))
        .groupBy(epoch_day(F.col("sec")).alias("day"), "item_id")
        .agg(*[F.count_if(F.col("behavior") == k).alias(k) for k in kinds])
    )


def top_items_per_category_daily(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most viewed items per UTC day and category (as written on each line)."""
    counts = (
        _views(spark, data_dir)
        .groupBy(epoch_day(F.col("sec")).alias("day"), "category_id", "item_id")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    ranked = top_n(counts, ["day", "category_id"], [F.col("cnt").desc(), F.col("item_id").asc()], n)
    return ranked.select("day", "category_id", "item_id", "cnt", "rank")


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and UTC day: all events, events per behaviour, and distinct items touched.

    Users seldom touch an item twice a day, so counts per item are about as many as the lines. Lines are dealt
    into partitions that grow in number with the table, which bounds the counts that a task holds.
    """
    kinds = ["pv", "cart", "fav", "buy"]
    per_item = (
        _events(spark, data_dir)
        .select(epoch_day(F.col("sec")).alias("day"), "user_id", "item_id", "behavior")
        .repartition(parts_for(_lines(spark, data_dir)), "day", "user_id", "item_id")
        .groupBy("day", "user_id", "item_id")
        .agg(F.count(F.lit(1)).alias("_events"), *[F.count_if(F.col("behavior") == k).alias(f"_{k}") for k in kinds])
    )
    return per_item.groupBy("day", "user_id").agg(
        F.sum("_events").alias("events"),
        *[F.sum(f"_{k}").alias(k) for k in kinds],
        F.count(F.lit(1)).alias("items"),
    )


# ---------------------------------------------------------------- data quality


def item_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items seen under two or more category ids, with the sorted categories and line count."""
    per_category = _events(spark, data_dir).groupBy("item_id", "category_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_category.groupBy("item_id")
        .agg(F.sort_array(F.collect_list("category_id")).alias("categories"), F.sum("_n").alias("lines"))
        .where(F.size("categories") >= 2)
    )


def dedup_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct line text: ``value, first_line_id, copies`` (exact code-point equality)."""
    return lines.groupBy("value").agg(F.min("line_id").alias("first_line_id"), F.count(F.lit(1)).alias("copies"))


def behavior_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse repeated behaviour lines, keeping the first ``line_id`` and the number of copies."""
    return dedup_lines(_lines(spark, data_dir))


# ---------------------------------------------------------------- behaviour over time


def user_sessions(spark: SparkSession, data_dir: str, gap: int = 1800) -> DataFrame:
    """Per-user sessions split by more than ``gap`` seconds of inactivity, with event counts."""
    events = _events(spark, data_dir)
    found = sessions(
        events,
        "user_id",
        gap,
        {
            "events": F.lit(1),
            "views": (F.col("behavior") == "pv").cast("int"),
            "buys": (F.col("behavior") == "buy").cast("int"),
        },
        parts=parts_for(_lines(spark, data_dir)),
    )
    return found.select(
        "user_id",
        F.timestamp_seconds("start_sec").alias("session_start"),
        F.timestamp_seconds("end_sec").alias("session_end"),
        "events",
        "views",
        "buys",
    )


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users first seen on each UTC day, how many are active on each later day.

    Each user counts once a day before anything is compared, so a busy user costs one row per day.
    """
    events = _events(spark, data_dir)
    active = events.select("user_id", F.floor(F.col("sec") / DAY).alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    counts = (active.withColumn("first", first).groupBy("first", (F.col("day") - F.col("first")).cast("int").alias("days_after"))
              .agg(F.count("*").alias("active_users")))
    cohort = F.max(F.when(F.col("days_after") == 0, F.col("active_users"))).over(Window.partitionBy("first"))
    return counts.withColumn("cohort_users", cohort).select(
        F.date_from_unix_date(F.col("first").cast("int")).alias("cohort_day"), "days_after", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"))


USER_RETENTION_SQL = VALID_BEHAVIOR_ROWS_CTE + """
, active AS (SELECT DISTINCT user_id, CAST(floor(sec / 86400) AS BIGINT) AS day FROM behavior_rows),
firsts AS (SELECT user_id, min(day) AS first FROM active GROUP BY user_id),
sizes AS (SELECT first, count(*) AS cohort_users FROM firsts GROUP BY first)
SELECT DATE '1970-01-01' + CAST(first AS INTEGER) AS cohort_day, CAST(day - first AS INTEGER) AS days_after,
       any_value(cohort_users) AS cohort_users, count(*) AS active_users, count(*) / any_value(cohort_users) AS retention
FROM active JOIN firsts USING (user_id) JOIN sizes USING (first) GROUP BY first, day"""


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that users put in their cart and have not bought at that time or later."""
    events = _events(spark, data_dir)
    bought = events.where(F.col("behavior") == "buy").groupBy("user_id", "item_id").agg(F.max("sec").alias("settled"))
    adds = (events.where(F.col("behavior") == "cart").groupBy("user_id", "item_id", "sec").agg(F.count("*").alias("n")))
    still_open = F.col("settled").isNull() | (F.col("sec") > F.col("settled"))
    return adds.join(bought, ["user_id", "item_id"], "left").where(still_open).groupBy("user_id", "item_id").agg(
        F.sum("n").alias("adds"), F.timestamp_seconds(F.min("sec")).alias("first_cart_time"),
        F.timestamp_seconds(F.max("sec")).alias("last_cart_time"))


ABANDONED_CARTS_SQL = VALID_BEHAVIOR_ROWS_CTE + """
SELECT user_id, item_id, count(*) AS adds, min(ts) AS first_cart_time, max(ts) AS last_cart_time
FROM behavior_rows c
WHERE behavior = 'cart' AND NOT EXISTS (
  SELECT 1 FROM behavior_rows b
  WHERE b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id AND b.sec >= c.sec)
GROUP BY user_id, item_id"""


def view_to_buy_conversions(spark: SparkSession, data_dir: str, within: int = 3600) -> DataFrame:
    """For every purchase line, the latest view of the same item by the same user in the
    ``within`` seconds up to and including the purchase second."""
    events = _events(spark, data_dir)
    buys = events.where(F.col("behavior") == "buy").select(
        F.col("line_id").alias("buy_line_id"), "user_id", "item_id", "ts", "sec"
    )
    views = events.where(F.col("behavior") == "pv").select("user_id", "item_id", "sec")
    found = latest_preceding(buys, views, ["user_id", "item_id"], within)
    return found.select(
        "buy_line_id",
        "user_id",
        "item_id",
        F.col("ts").alias("buy_time"),
        F.timestamp_seconds("match_sec").alias("view_time"),
        F.col("match_sec").isNotNull().alias("converted"),
    )


# ---------------------------------------------------------------- sketches


def heavy_hitter_items_approx(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Items holding at least ``share`` of all views, with their view counts.

    Lines are read and counted once: the total is the sum of the counts per item, which share
    their shuffle with it. The counts are exact, which meets any error bound.
    """
    counts = _views(spark, data_dir).groupBy("item_id").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    return counts.where(F.col("_n") >= F.lit(share) * total).select(
        "item_id", F.col("_n").cast("double").alias("est_cnt")
    )


def item_distinct_viewers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and distinct viewers per item and UTC day.

    Counted exactly in two levels: most items have few viewers, where a sketch costs more and errs.
    """
    keys = {"day": epoch_day(F.col("sec")), "item_id": F.col("item_id")}
    return events_and_distinct(_views(spark, data_dir), keys, "user_id", "views", "viewers_estimate")


# ---------------------------------------------------------------- late data


def late_rows(spark: SparkSession, data_dir: str, lateness: int = 300, size: int = HOUR, slide: int = 300) -> DataFrame:
    """Which view lines a streaming hot-items count would drop as too late, per window.

    Lines arrive in ``line_id`` order; the watermark a line meets is the largest event time of all
    valid lines before it minus ``lateness`` seconds. Times after the end of the regular data, such as
    milliseconds read as seconds, don't move the watermark. A view is lost to every window containing it
    whose end is at or behind that watermark (the window has already been emitted). This is the
    strictest case of one line per micro-batch; larger batches can only drop fewer lines.

    Returns one row per (late line, closed window): ``window_end, line_id, ts, watermark`` and
    ``dropped``, the number of lines that window lost.
    """
    events = _events(spark, data_dir)
    regular = F.when(F.col("sec") <= plausible_end(events), F.col("sec")).alias("_regular")
    arrived = events.select("line_id", "sec", (F.col("behavior") == "pv").alias("_viewed"), regular)
    marked = arrival_watermarks(arrived, "line_id", "_regular", lateness)
    late = marked.where(F.col("_viewed") & F.col("_wm").isNotNull())
    closed = late.select(
        "line_id", "sec", "_wm", F.explode(F.sequence(
            floor_seconds(F.col("sec"), slide) + slide, floor_seconds(F.col("sec"), slide) + size, F.lit(slide)
        )).alias("_end")
    ).where(F.col("_end") <= F.col("_wm"))
    # One small row per window goes to the late lines, which can be many times the input, not the other way round.
    per_window = closed.groupBy("_end").agg(F.count(F.lit(1)).alias("dropped"))
    return closed.join(F.broadcast(per_window), "_end").select(
        F.timestamp_seconds("_end").alias("window_end"),
        "line_id",
        F.timestamp_seconds("sec").alias("ts"),
        F.timestamp_seconds("_wm").alias("watermark"),
        "dropped",
    )


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hot items ranking as one text leaderboard per window (ranks from 0, 37-character
    rules, an empty line after each report)."""
    return leaderboard(hot_items(spark, data_dir), item_report_line(), 37, True)


HOT_ITEMS_REPORT_SQL = "WITH ranked AS (" + HOT_ITEMS_SQL + """)
SELECT window_end,
       repeat('=', 37) || chr(10) || 'Time: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('No' || (rank - 1) || ': GoodsId=' || item_id || ' ViewCount=' || cnt || chr(10), '' ORDER BY rank)
       || repeat('=', 37) || chr(10) || chr(10) AS report
FROM ranked GROUP BY window_end"""


DAILY_VIEWS_SCHEMA = "day date, item_id bigint, pv bigint"


def daily_item_views(lines: DataFrame) -> DataFrame:
    """Views per UTC day and item of a batch of behaviour lines."""
    return (
        behavior_events(lines)
        .where(F.col("behavior") == "pv")
        .groupBy(epoch_day(F.col("sec")).alias("day"), "item_id")
        .agg(F.count(F.lit(1)).alias("pv"))
    )


def merge_item_daily_counts(spark: SparkSession, table_path: str, batch_id: str, lines: DataFrame) -> None:
    """Add one batch of behaviour lines to the stored daily views; a batch merged before changes nothing.

    Only the batch's own counts are written, however large the table is.
    """
    put_batch(daily_item_views(lines), table_path, batch_id)


def read_item_daily_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored daily views: one row per day and item over all batches."""
    return read_batches(spark, table_path, DAILY_VIEWS_SCHEMA).groupBy("day", "item_id").agg(F.sum("pv").alias("pv"))


ITEM_DAILY_COUNTS_MERGE_SQL = VALID_BEHAVIOR_ROWS_CTE + """
SELECT CAST(make_timestamp((sec - ((sec % 86400) + 86400) % 86400) * 1000000) AS DATE) AS day, item_id,
       count(*) AS pv
FROM behavior_rows WHERE behavior = 'pv' GROUP BY 1, 2"""
