"""Stored batches that survive a stop at any point, exact distinct counts, and times at the edge of the range."""

import pytest
from pyspark.sql import functions as F

from eventide.functions.times import MAX_TIMESTAMP_SECONDS, strict_log_time
from eventide.operators.batches import put_batch, read_batches
from eventide.operators.counts import events_and_distinct
from eventide.operators.windows import sliding_counts
from eventide.plans.models import plausible_end


def test_a_batch_appears_whole_and_once(spark, tmp_dir):
    """Files of a stopped attempt are never read, and another attempt at a batch replaces the first."""
    table, schema = f"{tmp_dir}/table", "k int, n bigint"
    rows = lambda: sorted(map(tuple, read_batches(spark, table, schema).collect()))
    assert rows() == []
    put_batch(spark.createDataFrame([(1, 1), (2, 1)], schema), table, "a")
    failing = spark.createDataFrame([(3, 1), (4, 1)], schema).repartition(2).withColumn(
        "n", F.when(F.col("k") == 4, F.raise_error(F.lit("stopped"))).otherwise(F.col("n")))
    with pytest.raises(Exception, match="stopped"):
        put_batch(failing, table, "b")
    spark.createDataFrame([(9, 9)], schema).write.parquet(f"{table}/.spark-staging-of-a-stopped-job/batch_id=b")
    assert rows() == [(1, 1), (2, 1)]
    put_batch(spark.createDataFrame([(3, 1)], schema), table, "b")
    put_batch(spark.createDataFrame([(1, 1), (2, 1)], schema), table, "a")
    assert rows() == [(1, 1), (2, 1), (3, 1)]


def test_distinct_counts_of_small_groups(spark):
    rows = [(g, u) for g in range(2, 51) for u in range(g) for _ in range(2)] + [(2, None)]
    got = events_and_distinct(spark.createDataFrame(rows, "g int, u int"), {"g": F.col("g")}, "u", "events", "users")
    assert {r.g: (r.events, r.users) for r in got.collect()} == {g: (2 * g + (g == 2), float(g)) for g in range(2, 51)}


def test_log_time_followed_by_a_line_break(spark):
    times = spark.createDataFrame([("17/05/2015:10:05:03",), ("17/05/2015:10:05:03\r",), ("17/05/2015:10:05:03\n",)], "t string")
    assert [r[0] is None for r in times.select(strict_log_time(F.col("t"))).collect()] == [False, True, True]


def test_windows_at_the_end_of_time(spark):
    events = spark.createDataFrame([(1, MAX_TIMESTAMP_SECONDS), (1, 0)], "k int, sec bigint")
    assert sliding_counts(events, "k", 3600, 300).count() == 12


def test_end_of_a_year_of_data_with_one_wrong_clock(spark):
    hours = spark.range(365 * 24).select((F.col("id") * 3600).alias("sec"))
    rows = hours.union(spark.createDataFrame([(1_772_000_000_000,)], "sec bigint"))
    assert rows.select(plausible_end(rows)).first()[0] == (365 * 24 - 1) * 3600
