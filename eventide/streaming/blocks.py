"""Per-key patterns on streams, decided block by block in event time.

Spark's state store keeps every row until the block of time around it is complete: a windowed
count grouped by the row's own columns, in append mode. The window is wider than the block by the
seconds a pattern looks back and ahead, so a closed window holds all that its block's results
depend on. The batch operators of :mod:`eventide.operators.sequences` then find the results, and
each block keeps only those that begin in it, so every result comes out once. State is spread by
row, not by key, so a busy account is no larger group than any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.sequences import burst_flushes, first_following, next_pairs
from eventide.plans.logins import burst_alert_columns, consecutive_alert_columns, is_status
from eventide.plans.orders import is_action, outcome_columns

BLOCK = "_block_start"


def _kept_until_closed(
    events: DataFrame, columns: dict[str, Column], used: Column, block: int, before: int, after: int, lateness: str
) -> DataFrame:
    """Rows with ``columns`` and how often each occurs (``times``), once for every window that holds them.

    Rows that are not ``used`` still move the watermark; they share one row of nulls per window.
    """
    span = F.window("ts", f"{before + block + after} seconds", f"{block} seconds", f"{-before % block} seconds")
    timed = events.withColumn("ts", F.timestamp_seconds("time_s")).withWatermark("ts", lateness)
    kept = [F.when(used, column).alias(name) for name, column in columns.items()]
    return timed.groupBy(span, *kept).agg(F.count_if(used).alias("times"))


def _rows(batch: DataFrame, before: int) -> DataFrame:
    start = F.unix_seconds("window.start") + F.lit(before)
    return batch.where(F.col("times") > 0).withColumn(BLOCK, start).drop("window")


def _begun_in_block(found: DataFrame, begin: Column, block: int) -> DataFrame:
    return found.where((begin >= F.col(BLOCK)) & (begin < F.col(BLOCK) + F.lit(block)))


def failures_by_block(attempts: DataFrame, within: int, block: int, lateness: str) -> DataFrame:
    """Failed logins per user and second. A flush depends on the failures up to ``within`` seconds
    before and after the failure that set its timer."""
    columns = {"user_id": F.col("user_id"), "time_s": F.col("time_s")}
    return _kept_until_closed(attempts, columns, is_status("error"), block, within, within, lateness)


def closed_bursts(within: int, min_count: int, block: int) -> Callable[[DataFrame], DataFrame]:
    """Micro-batch transform: burst alerts of the blocks closed in the batch."""

    def transform(batch: DataFrame) -> DataFrame:
        flushes = burst_flushes(
            _rows(batch, within), ["user_id", BLOCK], within, min_count, sec_col="time_s", times=F.col("times"))
        return burst_alert_columns(_begun_in_block(flushes, F.col("flush_sec") - F.lit(within), block))

    return transform


def attempts_by_block(attempts: DataFrame, within: int, block: int, lateness: str) -> DataFrame:
    """All logins, since any of them breaks a pair of failures."""
    columns = {name: F.col(name) for name in ["user_id", "seq", "status", "time_s"]}
    return _kept_until_closed(attempts, columns, F.lit(True), block, 0, within, lateness)


def closed_pairs(within: int, block: int) -> Callable[[DataFrame], DataFrame]:
    """Micro-batch transform: consecutive-failure alerts of the blocks closed in the batch."""

    def transform(batch: DataFrame) -> DataFrame:
        failed = is_status("error")
        pairs = next_pairs(_rows(batch, 0), ["user_id", BLOCK], failed, failed, within, carry=[], sec_col="time_s")
        return consecutive_alert_columns(_begun_in_block(pairs, F.col("first_time_s"), block))

    return transform


def order_events_by_block(events: DataFrame, within: int, block: int, lateness: str) -> DataFrame:
    """Creations and payments of orders."""
    columns = {name: F.col(name) for name in ["order_id", "seq", "action", "time_s"]}
    return _kept_until_closed(events, columns, is_action("create") | is_action("pay"), block, 0, within, lateness)


def closed_outcomes(within: int, block: int) -> Callable[[DataFrame], DataFrame]:
    """Micro-batch transform: outcomes of the orders created in the blocks closed in the batch."""

    def transform(batch: DataFrame) -> DataFrame:
        matched = first_following(
            _rows(batch, 0), ["order_id", BLOCK], is_action("create"), is_action("pay"), within, carry=[], sec_col="time_s")
        return outcome_columns(_begun_in_block(matched, F.col("first_time_s"), block))

    return transform
