"""Event-time watermarks computed in batch, to predict what a stream would drop as late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600
# A pause this long separates the data from times written by wrong clocks.
LONG_PAUSE = 30 * 24 * HOUR


def plausible_end(df: DataFrame, sec_col: str = "sec") -> Column:
    """Scalar subquery: the latest event time of the longest stretch of hours without a long pause.

    Stretches are compared by their events, so a few times far ahead, such as milliseconds read as
    seconds, don't move the end, however long the data are. One row per hour is put in order.
    """
    hours = df.groupBy(F.floor(F.col(sec_col) / HOUR).alias("hour")).agg(F.count("*").alias("n"), F.max(sec_col).alias("last"))
    in_order = Window.orderBy("hour")
    starts = F.coalesce(F.col("hour") - F.lag("hour").over(in_order) > LONG_PAUSE // HOUR, F.lit(False)).cast("int")
    stretches = hours.withColumn("starts", starts).withColumn("stretch", F.sum("starts").over(in_order))
    ends = stretches.groupBy("stretch").agg(F.sum("n").alias("n"), F.max("last").alias("last"))
    return ends.select(F.max_by("last", "n")).scalar()


def arrival_watermarks(
    events: DataFrame, order_col: str, sec_col: str, lateness: int, block: int = 1 << 22
) -> DataFrame:
    """Add ``_wm``: the largest ``sec_col`` of all rows before this one in ``order_col`` order,
    minus ``lateness`` (null for the first row).

    A running maximum over the whole input would be one task. Instead rows are cut into blocks of
    ``block`` positions: each block's maximum is computed in parallel, a prefix maximum runs over
    the small table of blocks, and each block then runs its own prefix from that carried value.
    """
    blk = F.floor(F.col(order_col) / F.lit(block)).cast("bigint")
    with_block = events.withColumn("_blk", blk)
    block_max = with_block.groupBy("_blk").agg(F.max(sec_col).alias("_bmax"))
    carried = block_max.select(
        "_blk", F.max("_bmax").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry")
    )
    w = Window.partitionBy("_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    inside = with_block.withColumn("_inner", F.max(sec_col).over(w))
    joined = inside.join(carried, "_blk", "left")
    high = F.greatest(F.col("_inner"), F.col("_carry"))
    return joined.withColumn("_wm", high - F.lit(lateness)).drop("_blk", "_inner", "_carry")
