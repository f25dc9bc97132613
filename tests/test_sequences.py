"""Sequence operators against brute-force per-key models, with tiny time buckets so that
nearly every pattern crosses a bucket boundary and depends on the halo rows."""

import random
from bisect import bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventide.operators.sequences import (
    burst_flushes,
    first_following,
    latest_preceding,
    next_pairs,
    rolling_counts,
    sessions,
)
from eventide.plans import logins, orders
from tests.builders import rows, write_tables

def test_burst_and_pairs_of_one_account(spark, tmp_dir):
    """The timer set by a first failure flushes five seconds later, that second included."""
    start = 1_772_000_000
    logged = [(k, 7, "10.0.0.1", "error", start + t) for k, t in enumerate([0, 1, 2, 3, 6, 100, 100, 101, 102, 105])]
    d = write_tables(spark, tmp_dir, login_events=logged)
    bursts = rows(logins.login_burst_alerts(spark, d).select("user_id", F.unix_seconds("flush_time"), "cnt"))
    assert bursts == [(7, start + 105, 5)]
    pairs = rows(logins.login_consecutive_alerts(spark, d), "first_seq", "second_seq")
    assert pairs == [(0, 1), (1, 2), (2, 3), (3, 4), (5, 6), (6, 7), (7, 8), (8, 9)]


def test_order_paid_on_the_limit_and_after_it(spark, tmp_dir):
    start = 1_772_000_000
    told = [(1, 10, "create", start), (2, 10, "pay", start + 899), (3, 11, "create", start), (4, 11, "pay", start + 901), (5, 12, "create", start)]
    d = write_tables(spark, tmp_dir, order_events=told)
    got = rows(orders.order_outcomes(spark, d), "order_id", "code", "pay_seq")
    assert got == [(10, 0, 2), (11, 1, None), (12, 1, None)]


def _attempts(spark, cases):
    data, seq = [], 0
    for user, events in enumerate(cases):
        for status, t in events:
            seq += 1
            data.append((seq, user, "ip", status, t))
    return spark.createDataFrame(data, "seq bigint, user_id bigint, ip string, status string, time_s bigint")


@pytest.mark.parametrize(
    "events, alerts",
    [
        ([("error", t) for t in (0, 1, 2, 3)], 0),
        ([("error", t) for t in (0, 1, 2, 3, 5)], 1),
        ([("error", t) for t in (0, 1, 2, 3, 4)] + [("success", 2)], 1),
        ([("error", t) for t in (0, 4, 6, 7, 8, 10, 11)], 0),
    ],
)
def test_burst_boundaries(spark, events, alerts):
    assert logins.burst_alerts(_attempts(spark, [events])).count() == alerts


@pytest.mark.parametrize(
    "events, pairs",
    [([("error", 0), ("success", 1), ("error", 2)], 0), ([("error", 0), ("error", 5)], 0),
     ([("error", 0), ("error", 0)], 1), ([("error", 0), ("ERROR", 1), ("error", 2)], 0)],
)
def test_pair_boundaries(spark, events, pairs):
    assert logins.consecutive_alerts(_attempts(spark, [events])).count() == pairs


@pytest.mark.parametrize(
    "events, outcome",
    [
        ([("create", 0), ("pay", 899)], ["Success"]),
        ([("create", 0), ("pay", 900)], ["Request-timed-out"]),
        ([("create", 0), ("other", 1), ("pay", 2), ("pay", 3)], ["Success"]),
        ([("create", 0), ("create", 1), ("pay", 2)], ["Success", "Success"]),
        ([("pay", 0), ("create", 1)], ["Request-timed-out"]),
        ([("create", 5), ("PAY", 6)], ["Request-timed-out"]),
    ],
)
def test_outcome_boundaries(spark, events, outcome):
    data = [(i, 1, a, t) for i, (a, t) in enumerate(events)]
    df = spark.createDataFrame(data, "seq bigint, order_id bigint, action string, time_s bigint")
    assert sorted(r["status"] for r in orders.outcomes(df).collect()) == outcome
    success = [r for r in orders.outcomes(df).collect() if r["status"] == "Success"]
    if events[2:3] == [("pay", 2)] and events[1] == ("other", 1):
        assert success[0]["pay_seq"] == 2


def _random_events(seed, keys=60, per_key=40, span=60):
    rnd = random.Random(seed)
    out, seq = [], 0
    for key in range(keys):
        for _ in range(rnd.randint(1, per_key)):
            seq += 1
            out.append((seq, key, rnd.choice(["a", "b", "c"]), rnd.randint(0, span)))
    rnd.shuffle(out)
    return out


def _frame(spark, data):
    return spark.createDataFrame(data, "seq bigint, k bigint, kind string, sec bigint")


def _by_key(data):
    groups = defaultdict(list)
    for seq, k, kind, sec in data:
        groups[k].append((sec, seq, kind))
    return {k: sorted(v) for k, v in groups.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_burst_flushes_match_timer_model(spark, seed):
    data = _random_events(seed)
    got = rows(burst_flushes(_frame(spark, data).where(F.col("kind") == "a"), "k", 5, 3, bucket=7), "k", "flush_sec", "cnt")
    expected = []
    for k, events in _by_key(data).items():
        fails = sorted(s for s, _, kind in events if kind == "a")
        timers = sorted({s + 5 for s in fails})
        buffer, i = [], 0
        for t in timers:
            while i < len(fails) and fails[i] <= t:
                buffer.append(fails[i])
                i += 1
            if len(buffer) >= 3:
                expected.append((k, t, len(buffer)))
            buffer = []
    assert got == sorted(expected)


@pytest.mark.parametrize("seed", [3, 4])
def test_rolling_counts_match_brute_force(spark, seed):
    data = _random_events(seed)
    got = rows(rolling_counts(_frame(spark, data).where(F.col("kind") == "a"), "k", 5, 3, bucket=6), "k", "sec", "cnt")
    expected = []
    for k, events in _by_key(data).items():
        fails = [s for s, _, kind in events if kind == "a"]
        for t in sorted(set(fails)):
            n = sum(1 for s in fails if t - 5 < s <= t)
            if n >= 3:
                expected.append((k, t, n))
    assert got == sorted(expected)


@pytest.mark.parametrize("seed", [5, 6])
def test_next_pairs_match_brute_force(spark, seed):
    data = _random_events(seed)
    df = _frame(spark, data)
    got = rows(next_pairs(df, "k", F.col("kind") == "a", F.col("kind") == "b", 4, carry=[], bucket=5),
               "k", "first_seq", "second_seq")
    expected = []
    for k, events in _by_key(data).items():
        for (s1, q1, k1), (s2, q2, k2) in zip(events, events[1:]):
            if k1 == "a" and k2 == "b" and s2 - s1 < 4:
                expected.append((k, q1, q2))
    assert got == sorted(expected)


@pytest.mark.parametrize("seed", [7, 8])
def test_first_following_matches_brute_force(spark, seed):
    data = _random_events(seed)
    df = _frame(spark, data)
    got = rows(first_following(df, "k", F.col("kind") == "a", F.col("kind") == "b", 9, carry=[], bucket=10),
               "k", "first_seq", "second_seq")
    expected = []
    for k, events in _by_key(data).items():
        bs = [(s, q) for s, q, kind in events if kind == "b"]
        for s, q, kind in events:
            if kind != "a":
                continue
            i = bisect_right(bs, (s, q))
            match = bs[i] if i < len(bs) and bs[i][0] - s < 9 else None
            expected.append((k, q, match[1] if match else None))
    assert got == sorted(expected, key=lambda r: (r[0], r[1], r[2] is None, r[2] or 0))


@pytest.mark.parametrize("seed", [9])
def test_latest_preceding_matches_brute_force(spark, seed):
    data = _random_events(seed, span=100)
    df = _frame(spark, data)
    targets = df.where(F.col("kind") == "a").select("seq", "k", "sec")
    cands = df.where(F.col("kind") == "b").select("k", "sec")
    got = rows(latest_preceding(targets, cands, "k", 7, bucket=8), "seq", "match_sec")
    expected = []
    for k, events in _by_key(data).items():
        for s, q, kind in events:
            if kind == "a":
                prior = [t for t, _, kk in events if kk == "b" and s - 7 <= t <= s]
                expected.append((q, max(prior) if prior else None))
    assert got == sorted(expected, key=lambda r: (r[0], r[1] is None, r[1] or 0))


@pytest.mark.parametrize("seed", [10])
def test_sessions_match_brute_force(spark, seed):
    data = _random_events(seed, span=400)
    df = _frame(spark, data)
    got = rows(sessions(df, "k", 20, {"n": F.lit(1), "a": (F.col("kind") == "a").cast("int")}, bucket=50),
               "k", "start_sec", "end_sec", "n", "a")
    expected = []
    for k, events in _by_key(data).items():
        current = None
        for s, _, kind in events:
            if current is None or s - current[2] > 20:
                if current:
                    expected.append(tuple(current))
                current = [k, s, s, 0, 0]
            current[2] = s
            current[3] += 1
            current[4] += kind == "a"
        expected.append(tuple(current))
    assert got == sorted(expected)
