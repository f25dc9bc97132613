import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from eventide.operators import windows
from eventide.plans import clickstream, weblog
from tests.builders import rows, write_tables

BEHAVIOURS = [
    "1,10,1,pv,1511658000",
    "2,10,1,pv,1511658060",
    "3,20,2,pv,1511658299",
    "4,20,2,pv,1511658300",
    "5,20,2,pv,1511658301",
    "6,30,3,pv,1511658302",
    "7,40,4,pv,1511658303",
    "8,40,4,buy,1511658304",
]

ACCESS_LOG = [
    "10.0.0.1 - - 17/05/2015:10:05:03 +0000 GET /a",
    "10.0.0.2 - - 17/05/2015:10:05:04 +0000 GET /a",
    "10.0.0.1 - - 17/05/2015:10:05:05 +0000 GET /b",
    "10.0.0.1 - - 17/05/2015:10:05:02 +0000 GET /b",
    "10.0.0.3 - - 17/05/2015:10:05:06 +0000 POST /b",
]


def _by_window(df, key):
    out = defaultdict(list)
    for r in df.select(F.unix_seconds("window_end").alias("e"), key, "cnt", "rank").collect():
        out[r["e"]].append((r["rank"], r[key], r["cnt"]))
    return {e: sorted(v) for e, v in out.items()}


def test_hot_items_golden(spark, tmp_dir):
    d = write_tables(spark, tmp_dir, behavior_lines=BEHAVIOURS)
    result = clickstream.hot_items(spark, d)
    assert result.count() == 38
    windows = _by_window(result, "item_id")
    assert len(windows) == 13
    assert windows[1511658300] == [(1, 10, 2), (2, 20, 1)]
    for end in range(1511658600, 1511661601, 300):
        assert windows[end] == [(1, 20, 3), (2, 10, 2), (3, 30, 1)]
    assert windows[1511661900] == [(1, 20, 2), (2, 30, 1), (3, 40, 1)]


def test_item_window_counts_law(spark, tmp_dir):
    d = write_tables(spark, tmp_dir, behavior_lines=BEHAVIOURS)
    total = clickstream.item_window_counts(spark, d).agg(F.sum("cnt")).first()[0]
    assert total == 12 * 7


def test_hot_items_report_text(spark, tmp_dir):
    d = write_tables(spark, tmp_dir, behavior_lines=BEHAVIOURS)
    report = clickstream.hot_items_report(spark, d).where(F.unix_seconds("window_end") == 1511658300).first()["report"]
    assert report == (
        "=====================================\n"
        "Time: 2017-11-26 01:05:00.0\n"
        "No0: GoodsId=10 ViewCount=2\n"
        "No1: GoodsId=20 ViewCount=1\n"
        "=====================================\n\n"
    )


def test_hot_urls_golden_and_report(spark, tmp_dir):
    d = write_tables(spark, tmp_dir, access_log_lines=ACCESS_LOG)
    result = weblog.hot_urls(spark, d)
    assert result.count() == 25
    windows = _by_window(result, "url")
    first = 1431857105
    assert windows[first] == [(1, "/a", 2), (2, "/b", 1)]
    for end in range(first + 5, first + 60, 5):
        assert windows[end] == [(1, "/a", 2), (2, "/b", 2)]
    assert windows[first + 60] == [(1, "/b", 1)]
    report = weblog.hot_urls_report(spark, d).where(F.unix_seconds("window_end") == first).first()["report"]
    assert report == (
        "=====================\n"
        "Time: 2015-05-17 10:05:05.0\n"
        "No1: URL: /a Views: 2\n"
        "No2: URL: /b Views: 1\n"
        "=====================\n"
    )


def test_report_label_ignores_session_zone(spark, tmp_dir):
    d = write_tables(spark, tmp_dir, behavior_lines=BEHAVIOURS)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        report = clickstream.hot_items_report(spark, d).where(F.col("report").contains("01:05:00.0")).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert report == 1


def test_ties_never_extend_the_list(spark, tmp_dir):
    lines = [f"{u},{item},1,pv,1000" for u, item in enumerate([5, 4, 3, 2, 1])]
    d = write_tables(spark, tmp_dir, behavior_lines=lines)
    got = rows(clickstream.daily_top_items(spark, d).where(F.unix_seconds("window_end") == 7200), "item_id", "rank")
    assert got == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]
    got = rows(clickstream.hot_items(spark, d).where(F.unix_seconds("window_end") == 1200), "item_id", "rank")
    assert got == [(1, 1), (2, 2), (3, 3)]


def test_trending_against_brute_force(spark, tmp_dir):
    import random

    rnd = random.Random(7)
    lines = [f"{rnd.randint(1, 9)},{rnd.randint(1, 6)},1,pv,{rnd.randint(0, 4 * 3600)}" for _ in range(400)]
    d = write_tables(spark, tmp_dir, behavior_lines=lines)
    counts = defaultdict(Counter)
    for line in lines:
        item, sec = int(line.split(",")[1]), int(line.split(",")[4])
        pane = sec - sec % 300
        for k in range(1, 13):
            counts[pane + 300 * k][item] += 1
    expected = []
    for end, c in list(counts.items()):
        before = counts.get(end - 3600, Counter())
        grown = sorted(((-(n - before[i]), i, n) for i, n in c.items() if n - before[i] > 0))
        for rank, (g, i, n) in enumerate(grown[:3], 1):
            expected.append((end, i, n, -g, rank))
    got = clickstream.trending_items(spark, d).select(
        F.unix_seconds("window_end"), "item_id", "cnt", "growth", "rank"
    ).collect()
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_report_label_across_daylight_saving_switch(spark, tmp_dir):
    # 2026-03-08 is a daylight-saving switch day in New York; labels stay in UTC
    d = write_tables(spark, tmp_dir, behavior_lines=["1,10,1,pv,1772932000"])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        labels = {r["report"].splitlines()[1] for r in clickstream.hot_items_report(spark, d).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert "Time: 2026-03-08 02:00:00.0" in labels and "Time: 2026-03-08 01:10:00.0" in labels
    assert len(labels) == 12


def _plan(df):
    """The physical plan from the result down to the tables."""
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_growth_equals_a_plain_version(spark):
    rnd = random.Random(8)
    events = [(rnd.choice([1, 1, 2, 3, None]), rnd.choice([rnd.randint(-50, 200), rnd.randint(0, 900)])) for _ in range(300)]
    expected = []
    for key in (1, 2, 3, None):
        for end in range(-60, 1200, 10):
            within = lambda start, stop: sum(k == key and start <= sec < stop for k, sec in events)
            now, before = within(end - 30, end), within(end - 60, end - 30)
            if now > before:
                expected.append((end, key or 0, now, before, now - before))
    found = windows.window_growth(spark.createDataFrame(events, "k long, sec long"), "k", 30, 10)
    assert rows(found.fillna(0, "k")) == sorted(expected)
    # Windows are spread out after the last shuffle.
    assert _plan(found).index("Generate explode") < _plan(found).index("Exchange")


def test_distinct_counts_of_busy_keys_equal_a_plain_version(spark):
    rnd = random.Random(9)
    events = spark.createDataFrame([(rnd.choice([1, 1, 1, 2, 3]), rnd.randint(1, 6), rnd.randint(-100, 500)) for _ in range(400)], "k long, v long, sec long")
    for least in (1, 2, 12, 17):
        found = windows.sliding_counts_distinct(events, "k", "v", 30, 10, min_count=least)
        assert rows(found) == rows(windows.sliding_counts_distinct(events, "k", "v", 30, 10).where(F.col("cnt") >= least))
    # Only what is near a busy time is spread over windows.
    assert _plan(found).index("Generate explode") < _plan(found).index("LeftSemi")
