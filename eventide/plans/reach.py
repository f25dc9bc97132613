"""How many different users each category reaches, from stored daily summaries.

A summary holds a HyperLogLog sketch of the day's users, a few kilobytes at most, which can be joined with those
of other days and batches. So a week's reach needs no line to be read again, and a user seen on several days
counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import epoch_day
from eventide.operators.batches import put_batch, read_batches
from eventide.session import new_work_dir
from eventide.sources.behavior import behavior_events
from eventide.sources.tables import read_table

#: Two to this power registers give a standard error of 0.8%; small groups are counted almost exactly.
PRECISION = 14
SUMMARIES = "day date, category_id int, views bigint, users binary"


def add_category_summaries(table_path: str, batch_id: str, lines: DataFrame) -> None:
    """Store the daily summaries of one batch of behaviour lines; a batch added before changes nothing."""
    views = behavior_events(lines).where(F.col("behavior") == "pv")
    put_batch(views.groupBy(epoch_day(F.col("sec")).alias("day"), "category_id").agg(
        F.count("*").alias("views"), F.hll_sketch_agg("user_id", PRECISION).alias("users")), table_path, batch_id)


def category_reach(spark: SparkSession, table_path: str, days: int = 7) -> DataFrame:
    """Views and estimated users of each category in the ``days`` up to each day on which it was viewed."""
    stored = read_batches(spark, table_path, SUMMARIES)
    counted = stored.select("category_id", "views", "users", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("after"), "day")
    # Only days with views of their own are reported, so a summary that is moved on marks its first day.
    reach = counted.groupBy(F.date_add("day", F.col("after")).alias("day"), "category_id").agg(
        F.min("after").alias("nearest"), F.sum("views").alias("views_7d"), F.hll_union_agg("users").alias("users"))
    return reach.where("nearest = 0").select(
        "day", "category_id", "views_7d", F.hll_sketch_estimate("users").cast("double").alias("reach_7d"))


def category_reach_weekly_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users each category reached in the last 7 days, answered from summaries stored in the shared work folder."""
    summaries = new_work_dir(spark, "category-summaries")
    add_category_summaries(summaries, "all", read_table(spark, data_dir, "behavior_lines").select("line_id", "value"))
    return category_reach(spark, summaries)
