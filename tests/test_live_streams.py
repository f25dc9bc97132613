"""Streams as the command line starts them: results while input still arrives, malformed lines set aside."""

from pyspark.sql import functions as F

from eventide.plans import clickstream
from tests.builders import rows, write_tables


def test_a_wrong_clock_makes_nothing_late(spark, tmp_dir):
    lines = ["1,7,1,pv,1700000000", "1,7,1,pv,1700000000000", "1,7,1,pv,1700000010", "1,7,1,pv,1700009000", "1,7,1,pv,1700000020"]
    folder = write_tables(spark, tmp_dir, behavior_lines=lines)
    late = clickstream.late_rows(spark, folder, lateness=300).select("line_id").distinct()
    assert rows(late) == [(5,)]


def test_open_cart_adds(spark, tmp_dir):
    lines = ["1,7,1,cart,40", "1,7,1,cart,10", "1,7,1,buy,20", "1,7,1,cart,30", "1,8,1,cart,20", "1,8,1,buy,20", "2,7,1,cart,5"]
    found = clickstream.abandoned_carts(spark, write_tables(spark, tmp_dir, behavior_lines=lines))
    assert rows(found.select("user_id", "item_id", "adds", F.unix_seconds("first_cart_time"), F.unix_seconds("last_cart_time"))) == [
        (1, 7, 2, 30, 40), (2, 7, 1, 5, 5)]


def test_retention_by_day_of_first_activity(spark, tmp_dir):
    day = 86400
    lines = ["1,7,1,pv,5", f"1,7,1,pv,{2 * day}", "2,7,1,buy,9", "2,7,1,buy,9", f"3,7,1,pv,{2 * day + 1}"]
    found = clickstream.user_retention(spark, write_tables(spark, tmp_dir, behavior_lines=lines))
    assert rows(found.select(F.unix_date("cohort_day"), "days_after", "cohort_users", "active_users", "retention")) == [
        (0, 0, 2, 2, 1.0), (0, 2, 2, 1, 0.5), (2, 0, 1, 1, 1.0)]


def test_late_rows_stay_where_they_are(spark, tmp_dir):
    """Each window's number of late lines goes to the lines, also where Spark would shuffle both."""
    lines = ["1,7,1,pv,100000", "1,7,1,pv,90000", "2,7,1,pv,90001"]
    folder = write_tables(spark, tmp_dir, behavior_lines=lines)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        late = clickstream.late_rows(spark, folder)
        assert "BroadcastHashJoin [_end" in late._jdf.queryExecution().executedPlan().toString()
        assert {(r.line_id, r.dropped) for r in late.collect()} == {(2, 2), (3, 2)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
