from datetime import datetime

import pytest
from pyspark.sql import functions as F

from eventide.functions import strict_log_time, whole_number
from eventide.plans import clickstream, topic, weblog
from eventide.sources.access_log import requests
from eventide.sources.behavior import behaviors
from tests.builders import rows, write_tables


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("x")).first()[0]


@pytest.mark.parametrize(
    "text, expected",
    [("5", 5), ("+5", 5), ("-0", 0), (" \t12\r\n", 12), ("12a", None), ("1e6", None), ("", None),
     ("NULL", None), ("99999999999999999999", None), ("١", None), (" 1 2", None)],
)
def test_whole_numbers(spark, text, expected):
    assert _one(spark, whole_number, text) == expected


def test_int_range(spark):
    assert _one(spark, lambda c: whole_number(c, "int"), "2147483648") is None
    assert _one(spark, lambda c: whole_number(c, "int"), "-2147483648") == -2147483648


@pytest.mark.parametrize(
    "text, ok",
    [("17/05/2015:10:05:03", True), ("[17/05/2015:10:05:03", False), ("32/05/2015:10:05:03", False),
     ("7/05/2015:10:05:03", False), ("17/13/2015:10:05:03", False), ("29/02/2015:10:05:03", False),
     ("29/02/2016:10:05:03", True), ("17/05/2015:24:00:00", False), ("17/05/2015:10:05:60", False),
     ("17/05/2015:10:05:03x", False), ("17/May/2015:10:05:03", False)],
)
def test_strict_log_time(spark, text, ok):
    assert (_one(spark, strict_log_time, text) is not None) == ok


def test_log_time_is_utc_in_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = spark.createDataFrame([("17/05/2015:10:05:03",)], "v string").select(
            F.unix_seconds(strict_log_time(F.col("v")))
        ).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == 1431857103


def test_behavior_line_rules(spark, tmp_dir):
    lines = [
        "1,2,3,pv,5,x",           # extra field ignored
        "1,2,3,pv",               # too few fields
        "a,2,3,pv,5",             # bad number
        "",                       # empty
        "1,2,3, pv,5",            # behaviour kept untrimmed
        " 7 ,\t8, 9 ,pv, 10\r",   # numbers may carry whitespace
        "1;2;3;pv;5",             # other separator
        "1,2,3000000000,pv,5",    # category must fit int
        "﻿user_id,item_id,category_id,behavior,timestamp",
    ]
    d = write_tables(spark, tmp_dir, behavior_lines=lines)
    ok = rows(clickstream.behavior_ingest(spark, d), "line_id", "user_id", "item_id", "category_id", "behavior")
    assert ok == [(1, 1, 2, 3, "pv"), (5, 1, 2, 3, " pv"), (6, 7, 8, 9, "pv")]
    bad = rows(clickstream.behavior_quarantine(spark, d), "line_id", "reason")
    assert bad == [(2, "too_few_fields"), (3, "bad_number"), (4, "empty"), (7, "too_few_fields"),
                   (8, "bad_number"), (9, "bad_number")]


def test_behavior_fail_mode(spark, tmp_dir):
    d = write_tables(spark, tmp_dir, behavior_lines=["1,2,3,pv,5", "broken"])
    lines = spark.read.parquet(f"{d}/behavior_lines.parquet")
    assert behaviors(lines).count() == 1
    with pytest.raises(Exception, match="malformed behaviour line 2"):
        behaviors(lines, on_error="fail").collect()


def test_access_log_rules(spark, tmp_dir):
    lines = [
        "10.0.0.1 - - 17/05/2015:10:05:03 +0000 GET /a",
        "10.0.0.1 bob - 17/05/2015:10:05:03 +0000 GET /a?q=1\r",
        "10.0.0.1 - - [17/05/2015:10:05:03 +0000] GET /a",
        "10.0.0.1 - - 32/05/2015:10:05:03 +0000 GET /a",
        "10.0.0.1 - -  17/05/2015:10:05:03 +0000 GET /a",
        "10.0.0.1 - - 17/05/2015:10:05:03",
        "10.0.0.1  - 17/05/2015:10:05:03 +0000 GET /b",
        "",
    ]
    d = write_tables(spark, tmp_dir, access_log_lines=lines)
    ok = rows(weblog.access_log_ingest(spark, d), "line_id", "ip", "user", "method", "url")
    assert ok == [(1, "10.0.0.1", "-", "GET", "/a"), (2, "10.0.0.1", "bob", "GET", "/a?q=1\r"),
                  (7, "10.0.0.1", "", "GET", "/b")]
    bad = rows(weblog.access_log_quarantine(spark, d), "line_id", "reason")
    assert bad == [(3, "bad_time"), (4, "bad_time"), (5, "bad_time"), (6, "too_few_fields"), (8, "empty")]
    lines_df = spark.read.parquet(f"{d}/access_log_lines.parquet")
    with pytest.raises(Exception, match="malformed access log line"):
        requests(lines_df, on_error="fail").collect()


def test_topic_records_are_trimmed(spark, tmp_dir):
    ts = datetime(2026, 3, 2, 0, 0, 1)
    records = [
        ("t", 0, 1, ts, 0, None, b" 1 ,\t2, 3 , pv ,1772409600\n"),
        ("t", 0, 2, ts, 0, None, None),
        ("t", 1, 1, ts, 0, b"7", b"1,2,3"),
        ("t", 1, 2, ts, 0, None, b"\xff\xfe,2,3,pv,5"),
        ("t", 1, 3, ts, 0, None, b"1,2,3,PV,1772409600,extra"),
    ]
    d = write_tables(spark, tmp_dir, behavior_topic=records)
    got = rows(topic.behavior_topic_ingest(spark, d), "partition", "offset", "user_id", "behavior")
    assert got == [(0, 1, 1, "pv"), (1, 3, 1, "PV")]
    bad = rows(topic.behavior_topic_quarantine(spark, d), "partition", "offset", "reason")
    assert bad == [(0, 2, "null_value"), (1, 1, "too_few_fields"), (1, 2, "bad_utf8")]


def test_publish_keeps_bytes(spark, tmp_dir):
    d = write_tables(spark, tmp_dir, behavior_lines=["a,b\r", "", "é"])
    got = rows(topic.behavior_topic_publish(spark, d))
    assert got == [(1, "hotitems", None, bytearray(b"a,b\r")), (2, "hotitems", None, bytearray(b"")),
                   (3, "hotitems", None, bytearray("é".encode()))]
