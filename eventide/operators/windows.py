"""Event-time windows, keyed window counts and top-N rankings.

Sliding windows last ``size`` seconds, start at epoch multiples of ``slide`` and cover
``[window_end - size, window_end)``, so each event lies in ``size / slide`` windows.

Counting first pre-aggregates per slide-sized *pane* and key (a partial aggregate before the
shuffle, so a hot key costs one row per task and pane), and only then fans each pane count out to
the ``size / slide`` windows that contain it. The fan-out therefore multiplies the number of
distinct (pane, key) pairs, not the number of input rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions import floor_seconds
from eventide.functions.times import MAX_TIMESTAMP_SECONDS


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def sliding_counts(
    events: DataFrame,
    keys: str | Sequence[str],
    size: int,
    slide: int,
    sec_col: str = "sec",
    count_col: str = "cnt",
) -> DataFrame:
    """Events per key and sliding window: ``window_end (timestamp), *keys, cnt``.

    ``sec_col`` holds event times in epoch seconds.

    Keys without events in a window have no row, nor have windows that end past the last timestamp.
    """
    keys = _as_list(keys)
    panes = (
        events.select(*keys, floor_seconds(F.col(sec_col), slide).alias("_pane"))
        .groupBy("_pane", *keys)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return summed_panes(panes, keys, size, slide, count_col)


def last_end(pane: Column, size: int, slide: int) -> Column:
    """End of the last window that holds the times from ``pane`` on, in epoch seconds."""
    return floor_seconds(pane, slide) + size


def summed_panes(panes: DataFrame, keys: str | Sequence[str], size: int, slide: int, count_col: str = "cnt") -> DataFrame:
    """``window_end, *keys, cnt`` from counts ``_n`` per ``_pane`` (its start in epoch seconds) and key."""
    keys = _as_list(keys)
    pane = F.col("_pane")
    ends = F.sequence(last_end(pane - size, size, slide) + slide, last_end(pane, size, slide), F.lit(slide))
    fanned = panes.select(F.explode(ends).alias("_end"), *keys, "_n").where(F.col("_end") <= MAX_TIMESTAMP_SECONDS)
    return fanned.groupBy("_end", *keys).agg(F.sum("_n").alias(count_col)).select(
        F.timestamp_seconds("_end").alias("window_end"), *keys, count_col
    )


def sliding_counts_distinct(
    events: DataFrame,
    keys: str | Sequence[str],
    distinct_col: str,
    size: int,
    slide: int,
    sec_col: str = "sec",
    min_count: int | None = None,
) -> DataFrame:
    """Events and distinct ``distinct_col`` values per key and sliding window.

    Returns ``window_end, *keys, cnt, distinct``. With ``min_count`` only rows with at least
    that many events are kept. A window touches two blocks of ``size`` seconds at most, so one of them
    has half of its events: only panes near such blocks are fanned out to windows.
    """
    keys = _as_list(keys)
    per_value = (
        events.select(*keys, distinct_col, floor_seconds(F.col(sec_col), slide).alias("_pane"))
        .groupBy("_pane", *keys, distinct_col)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    ends = F.explode(F.sequence(F.col("_pane") + slide, F.col("_pane") + size, F.lit(slide))).alias("_end")
    if min_count is not None:
        block = F.floor(F.col("_pane") / F.lit(size)).alias("_block")
        busy = per_value.groupBy(block, *keys).agg(F.sum("_n").alias("_n")).where(2 * F.col("_n") >= min_count)
        near = busy.select(F.explode(F.sequence(F.col("_block") - 1, F.col("_block") + 1)).alias("_block"), *keys)
        per_value = per_value.withColumn("_block", block).join(near, ["_block", *keys], "left_semi").drop("_block")
    fanned = per_value.select(ends, *keys, distinct_col, "_n")
    per_window_value = fanned.groupBy("_end", *keys, distinct_col).agg(F.sum("_n").alias("_n"))
    counted = per_window_value.groupBy("_end", *keys).agg(F.sum("_n").alias("cnt"), F.count(F.lit(1)).alias("distinct"))
    if min_count is not None:
        counted = counted.where(F.col("cnt") >= min_count)
    return counted.select(F.timestamp_seconds("_end").alias("window_end"), *keys, "cnt", "distinct")


def window_growth(events: DataFrame, key: str, size: int, slide: int, sec_col: str = "sec") -> DataFrame:
    """Keys with more events in a sliding window than in the one just before it: ``_end, key, cnt, prev_cnt, growth``.

    A pane's events enter the window that ends with it, pass on to the previous window ``size`` seconds later
    and leave that after as long again. Running sums over these three changes give both counts, which stay the
    same until the next change, so panes are never multiplied before they are summed.
    """
    panes = (
        events.select(key, floor_seconds(F.col(sec_col), slide).alias("_pane"))
        .groupBy("_pane", key).agg(F.count(F.lit(1)).alias("_n")).repartition(key)
    )
    change = lambda after, now, before: F.struct(
        (F.col("_pane") + slide + after).alias("_from"), (now * F.col("_n")).alias("_now"), (before * F.col("_n")).alias("_before"))
    changes = panes.select(key, F.inline(F.array(change(0, 1, 0), change(size, -1, 1), change(2 * size, 0, -1))))
    in_order = Window.partitionBy(key).orderBy("_from")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = changes.select(
        key, "_from", F.lead("_from").over(in_order).alias("_until"), F.sum("_now").over(so_far).alias("cnt"),
        F.sum("_before").over(so_far).alias("prev_cnt")).withColumn("growth", F.col("cnt") - F.col("prev_cnt"))
    grown = counts.where((F.col("growth") > 0) & (F.col("_until") > F.col("_from")))
    return grown.select(F.explode(F.sequence("_from", F.col("_until") - slide, F.lit(slide))).alias("_end"), key, "cnt", "prev_cnt", "growth")


def top_n(
    df: DataFrame,
    partition_cols: str | Sequence[str],
    order_cols: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows per partition in ``order_cols`` order, numbered 1..n.

    Ties never extend the list. Spark plans this as a ``WindowGroupLimit`` on both sides of the
    shuffle, so each map task forwards at most ``n`` rows per partition value.
    """
    w = Window.partitionBy(*_as_list(partition_cols)).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def window_top_n(counts: DataFrame, key: str, n: int, count_col: str = "cnt") -> DataFrame:
    """Top ``n`` keys of each window by count descending, then key ascending."""
    ranked = top_n(counts, "window_end", [F.col(count_col).desc(), F.col(key).asc()], n)
    return ranked.select("window_end", key, count_col, "rank")
