import os
import random

import pytest
from pyspark.sql import functions as F

from eventide.operators.graph import connected_components
from eventide.plans import clickstream, logins, orders
from eventide.sources.text import read_lines, write_lines
from tests.builders import rows, write_tables


def test_item_daily_counts_merge_is_idempotent_and_atomic(spark, tmp_dir):
    lines = [f"{u},{u % 3},1,pv,{86400 * (u % 2) + u}" for u in range(60)] + ["bad"]
    d = write_tables(spark, f"{tmp_dir}/in", behavior_lines=lines)
    df = spark.read.parquet(f"{d}/behavior_lines.parquet")
    table = f"{tmp_dir}/table"
    parts = [df.where(F.col("line_id") % 3 == i) for i in range(3)]
    clickstream.merge_item_daily_counts(spark, table, "b2", parts[2])
    clickstream.merge_item_daily_counts(spark, table, "b0", parts[0])
    before = rows(clickstream.read_item_daily_counts(spark, table))
    broken = parts[1].withColumn("value", F.when(F.lit(True), F.raise_error(F.lit("interrupted"))))
    with pytest.raises(Exception):
        clickstream.merge_item_daily_counts(spark, table, "b1", broken)
    assert rows(clickstream.read_item_daily_counts(spark, table)) == before
    clickstream.merge_item_daily_counts(spark, table, "b1", parts[1])
    clickstream.merge_item_daily_counts(spark, table, "b0", parts[0])
    full = clickstream.daily_item_views(df)
    assert rows(clickstream.read_item_daily_counts(spark, table)) == rows(full)


def test_order_status_merge_keeps_newest_state(spark, tmp_dir):
    events = [(1, 7, "create", 100), (2, 7, "pay", 200), (3, 7, None, 300), (4, 8, None, 50), (5, 7, "view", 200)]
    d = write_tables(spark, f"{tmp_dir}/in", order_events=events)
    df = spark.read.parquet(f"{d}/order_events.parquet")
    table = f"{tmp_dir}/table"
    orders.merge_order_status(spark, table, "late", df.where(F.col("seq") >= 2))
    orders.merge_order_status(spark, table, "early", df.where(F.col("seq") < 2))
    orders.merge_order_status(spark, table, "late", df.where(F.col("seq") >= 2))
    got = rows(orders.read_order_status(spark, table).select("order_id", "events", F.unix_seconds("first_time"),
                                                             "last_action", "last_seq"))
    assert got == [(7, 4, 100, "view", 5), (8, 1, 50, None, None)]


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_via = {}
    for node, via in edges:
        find(("n", node))
        if via in by_via:
            parent[find(("n", node))] = find(("n", by_via[via]))
        else:
            by_via[via] = node
    groups = {}
    for (kind, node) in list(parent):
        groups.setdefault(find((kind, node)), []).append(node)
    return {node: min(members) for members in groups.values() for node in members}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = sorted({(rnd.randint(1, 300), f"ip{rnd.randint(1, 220)}") for _ in range(400)})
    # a long chain needs many rounds of propagation
    edges += [(1000 + i, f"chain{i}") for i in range(40)] + [(1001 + i, f"chain{i}") for i in range(40)]
    edges += [(3000 - i, f"down{i}") for i in range(30)] + [(2999 - i, f"down{i}") for i in range(30)]
    df = spark.createDataFrame(edges, "user_id bigint, ip string")
    got = dict((r["user_id"], r["label"]) for r in connected_components(df, "user_id", "ip").collect())
    assert got == _union_find(edges)


def test_shared_ip_clusters_ignore_empty_addresses(spark, tmp_dir):
    events = [(1, 1, "a", "error", 0), (2, 2, "a", "success", 0), (3, 3, "", "error", 0), (4, 4, "", "error", 0),
              (5, 5, None, "error", 0), (6, 6, None, "error", 0), (7, 2, "b", "error", 0), (8, 9, "b", "error", 0),
              (9, 7, "c", "error", 0)]
    d = write_tables(spark, tmp_dir, login_events=events)
    assert rows(logins.shared_ip_user_clusters(spark, d)) == [(1, 1, 3), (2, 1, 3), (9, 1, 3)]


def test_text_scan_round_trip_keeps_everything(spark, tmp_dir):
    # made-up lines covering the awkward cases: a byte order mark, CR, tabs, empty and long lines
    values = ["﻿user_id,item_id", "a\r", " \tb ", "", "x" * 5000, "﻿inner", "é,ü", ""]
    df = spark.createDataFrame([(v,) for v in values * 3], "value string")
    folder = os.path.join(tmp_dir, "text")
    write_lines(df.repartition(5), folder)
    assert sorted(r["value"] for r in read_lines(spark, folder).collect()) == sorted(values * 3)
    for i, name in enumerate(["bom-first.txt", "plain.txt"]):
        with open(os.path.join(tmp_dir, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(("﻿" if i == 0 else "") + "first\nsecond\n")
    got = sorted(r["value"] for r in read_lines(spark, os.path.join(tmp_dir, "*.txt")).collect())
    assert got == ["first", "second", "second", "﻿first"]


def test_dedup_keeps_first_delivery_and_null_groups(spark, tmp_dir):
    events = [(5, 1, None, "error", 10), (3, 1, None, "error", 10), (4, 1, "", "error", 10), (9, 2, "x", None, 1),
              (8, 2, "x", None, 1)]
    d = write_tables(spark, tmp_dir, login_events=events)
    assert rows(logins.login_events_dedup(spark, d)) == [(3, 1, None, "error", 10, 2), (4, 1, "", "error", 10, 1),
                                                         (8, 2, "x", None, 1, 2)]


def test_approximate_jobs_within_bounds(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    hours = F.unix_seconds("hour_start").alias("h")
    exact = {r["h"]: r["uv"] for r in clickstream.hourly_unique_visitors(spark, d).select(hours, "uv").collect()}
    for r in clickstream.hourly_unique_visitors_approx(spark, d).select(hours, "uv_estimate").collect():
        assert abs(r["uv_estimate"] - exact[r["h"]]) <= 0.02 * exact[r["h"]]
    views = clickstream._views(spark, d)
    n = views.count()
    counts = {r["item_id"]: r["c"] for r in views.groupBy("item_id").agg(F.count("*").alias("c")).collect()}
    reported = {r["item_id"]: r["est_cnt"] for r in clickstream.heavy_hitter_items_approx(spark, d).collect()}
    assert {i for i, c in counts.items() if c >= 0.01 * n} <= set(reported)
    assert all(counts[i] >= 0.005 * n and abs(v - counts[i]) <= 0.02 * counts[i] for i, v in reported.items())


def test_pay_delay_quantiles_rank_bound(spark, data_root):
    import math

    d = os.path.join(data_root, "sf0.01")
    paid = orders.order_outcomes(spark, d).where(F.col("code") == 0).select(
        F.floor(F.unix_seconds("create_time") / 86400).cast("int").alias("day"),
        (F.unix_seconds("pay_time") - F.unix_seconds("create_time")).alias("delay"),
    )
    delays = {}
    for r in paid.collect():
        delays.setdefault(r["day"], []).append(r["delay"])
    quantiles = orders.order_pay_delay_quantiles_approx(spark, d).withColumn("day", F.unix_date("day"))
    for r in quantiles.collect():
        values = sorted(delays[r["day"]])
        n = len(values)
        assert r["successes"] == n
        for q, got in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            lo, hi = values.index(got) + 1, n - values[::-1].index(got)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_late_rows_against_arrival_order(spark, tmp_dir):
    times = [3600, 7200, 7300, 3000, 900, 10800, 7250, 10000]
    lines = [f"1,{i},1,pv,{t}" for i, t in enumerate(times)]
    d = write_tables(spark, tmp_dir, behavior_lines=lines)
    got = rows(clickstream.late_rows(spark, d, lateness=300).select("line_id", F.unix_seconds("window_end"),
                                                                     F.unix_seconds("watermark")))
    expected = []
    for i, t in enumerate(times):
        if i == 0:
            continue
        wm = max(times[:i]) - 300
        pane = t - t % 300
        expected += [(i + 1, end, wm) for end in range(pane + 300, pane + 3601, 300) if end <= wm]
    assert got == sorted(expected)
