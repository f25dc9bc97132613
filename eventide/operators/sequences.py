"""Per-key sequence operators: burst flushes, adjacent pairs, followed-by matches and as-of lookups.

All of them order a key's events by time, so a naive plan puts every event of a key into one
task. A key may hold a large share of all rows (an attacked account, a crawler), so each key is
split into time buckets and each bucket receives a *halo*: copies of the neighbouring rows that
lie within the operator's time limit. A bucket then decides its own rows exactly, and no task
ever holds more than one bucket of one key. The halo costs ``limit / bucket`` extra rows.

Ordering inside a key is ``(sec, seq)``: event time, then a delivery position that breaks ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OWN = "_own"
BUCKET = "_bucket"


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def with_time_buckets(
    df: DataFrame, sec_col: str, bucket: int, halo: int, direction: str
) -> DataFrame:
    """Assign each row to its ``bucket``-second bucket and copy boundary rows into a neighbour.

    ``direction="ahead"``: rows in the first ``halo`` seconds of a bucket are also copied to the
    previous bucket, for operators that look forward in time. ``"behind"``: rows in the last
    ``halo`` seconds are copied to the next bucket, for operators that look back. Copies carry
    ``_own = false`` and must never produce output of their own.
    """
    if halo > bucket:
        raise ValueError("the bucket must be at least as long as the halo")
    sec = F.col(sec_col)
    b = F.floor(sec / F.lit(bucket)).cast("bigint")
    offset = sec - b * F.lit(bucket)
    own = F.struct(b.alias(BUCKET), F.lit(True).alias(OWN))
    if direction == "ahead":
        copy = F.when(offset < halo, F.struct((b - 1).alias(BUCKET), F.lit(False).alias(OWN)))
    elif direction == "behind":
        copy = F.when(offset >= bucket - halo, F.struct((b + 1).alias(BUCKET), F.lit(False).alias(OWN)))
    else:
        raise ValueError("direction must be 'ahead' or 'behind'")
    placements = F.filter(F.array(own, copy), lambda x: x.isNotNull())
    return df.withColumn("_place", F.explode(placements)).select("*", "_place.*").drop("_place")


def burst_flushes(
    events: DataFrame,
    keys: str | Sequence[str],
    within: int,
    min_count: int,
    sec_col: str = "sec",
    bucket: int = 3600,
    times: Column | None = None,
) -> DataFrame:
    """Buffer-and-flush bursts: ``*keys, flush_sec, cnt`` for flushes holding ``min_count`` events.

    Every event at ``s`` sets a flush timer at ``s + within``; no timer is ever cancelled, and
    each timer empties the buffer. An event at ``t`` is therefore flushed by the earliest timer at
    or after ``t``: ``min(s) + within`` over the key's events with ``t - within <= s <= t``.
    Events are first counted per (key, second), so repeated seconds cost one row. ``times`` says
    how many events a row stands for (one by default).
    """
    keys = _keys(keys)
    number = F.count(F.lit(1)) if times is None else F.sum(times)
    per_second = events.groupBy(*keys, F.col(sec_col).alias("_s")).agg(number.alias("_n"))
    placed = with_time_buckets(per_second, "_s", max(bucket, within), within, "behind")
    w = Window.partitionBy(*keys, BUCKET).orderBy("_s").rangeBetween(-within, 0)
    flushed = placed.withColumn("_flush", F.min("_s").over(w) + F.lit(within)).where(F.col(OWN))
    return (
        flushed.groupBy(*keys, F.col("_flush").alias("flush_sec"))
        .agg(F.sum("_n").alias("cnt"))
        .where(F.col("cnt") >= min_count)
    )


def rolling_counts(
    events: DataFrame,
    keys: str | Sequence[str],
    within: int,
    min_count: int,
    sec_col: str = "sec",
    bucket: int = 3600,
) -> DataFrame:
    """Events of the key in ``(t - within, t]`` for every second ``t`` at which it has an event.

    Returns ``*keys, sec, cnt`` for the seconds where ``cnt >= min_count``.
    """
    keys = _keys(keys)
    per_second = events.groupBy(*keys, F.col(sec_col).alias("_s")).agg(F.count(F.lit(1)).alias("_n"))
    placed = with_time_buckets(per_second, "_s", max(bucket, within), within, "behind")
    w = Window.partitionBy(*keys, BUCKET).orderBy("_s").rangeBetween(-(within - 1), 0)
    counted = placed.withColumn("cnt", F.sum("_n").over(w)).where(F.col(OWN))
    return counted.where(F.col("cnt") >= min_count).select(*keys, F.col("_s").alias(sec_col), "cnt")


def next_pairs(
    events: DataFrame,
    keys: str | Sequence[str],
    first: Column,
    second: Column,
    within: int,
    carry: Sequence[str],
    sec_col: str = "sec",
    seq_col: str = "seq",
    bucket: int = 3600,
) -> DataFrame:
    """Strict-contiguity pairs: a ``first`` row whose very next row of the key is a ``second`` row
    less than ``within`` seconds later (a gap equal to ``within`` does not match).

    Every row of the key takes part in the order, so any other row in between breaks the pair.
    Pairs overlap. Returns ``*keys`` plus ``first_<c>`` and ``second_<c>`` for each ``carry``
    column (``sec`` and ``seq`` are always carried).
    """
    keys = _keys(keys)
    carry = list(dict.fromkeys([sec_col, seq_col, *carry]))
    flagged = events.select(*keys, *carry, first.alias("_is_first"), second.alias("_is_second"))
    placed = with_time_buckets(flagged, sec_col, max(bucket, within), within, "ahead")
    w = Window.partitionBy(*keys, BUCKET).orderBy(sec_col, seq_col)
    nxt = {c: F.lead(c).over(w) for c in [*carry, "_is_second"]}
    paired = placed.select(
        *keys,
        F.col(OWN),
        F.col("_is_first"),
        *[F.col(c).alias(f"first_{c}") for c in carry],
        *[nxt[c].alias(f"second_{c}") for c in carry],
        nxt["_is_second"].alias("_next_is_second"),
    )
    matched = paired.where(
        F.col(OWN)
        & F.coalesce(F.col("_is_first"), F.lit(False))
        & F.coalesce(F.col("_next_is_second"), F.lit(False))
        & (F.col(f"second_{sec_col}") - F.col(f"first_{sec_col}") < within)
    )
    return matched.select(*keys, *[f"first_{c}" for c in carry], *[f"second_{c}" for c in carry])


def first_following(
    events: DataFrame,
    keys: str | Sequence[str],
    first: Column,
    second: Column,
    within: int,
    carry: Sequence[str],
    sec_col: str = "sec",
    seq_col: str = "seq",
    bucket: int = 6 * 3600,
) -> DataFrame:
    """Relaxed contiguity: for every ``first`` row, the first later ``second`` row of the key, if
    it comes less than ``within`` seconds after (other rows in between are skipped).

    Returns one row per ``first`` row: ``*keys``, ``first_<c>`` and ``second_<c>`` for each
    ``carry`` column; the ``second_*`` columns are null when nothing matched (a timeout).
    Several ``first`` rows may share one ``second`` row.

    The search runs over a descending order with a frame that ends just before the current row,
    so Spark maintains one running minimum per partition instead of rescanning every suffix.
    """
    keys = _keys(keys)
    carry = list(dict.fromkeys([sec_col, seq_col, *carry]))
    flagged = events.select(
        *keys, *carry, F.coalesce(first, F.lit(False)).alias("_is_first"), F.coalesce(second, F.lit(False)).alias("_is_second")
    ).where(F.col("_is_first") | F.col("_is_second"))
    placed = with_time_buckets(flagged, sec_col, max(bucket, within), within, "ahead")
    w = (
        Window.partitionBy(*keys, BUCKET)
        .orderBy(F.col(sec_col).desc(), F.col(seq_col).desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidate = F.when(F.col("_is_second"), F.struct(*[F.col(c) for c in carry]))
    nxt = F.min(candidate).over(w)
    found = placed.withColumn("_next", nxt).where(F.col(OWN) & F.col("_is_first"))
    in_time = F.col(f"_next.{sec_col}") - F.col(sec_col) < within
    return found.select(
        *keys,
        *[F.col(c).alias(f"first_{c}") for c in carry],
        *[F.when(in_time, F.col(f"_next.{c}")).alias(f"second_{c}") for c in carry],
    )


def latest_preceding(
    targets: DataFrame,
    candidates: DataFrame,
    keys: str | Sequence[str],
    within: int,
    sec_col: str = "sec",
    bucket: int = 86400,
) -> DataFrame:
    """As-of lookup: for every target row, the latest candidate second of the same key at or
    before the target's time and at most ``within`` seconds earlier (null when none).

    Candidates are reduced to distinct (key, second) first. Returns the target rows plus
    ``match_sec``.
    """
    keys = _keys(keys)
    cand = candidates.select(*keys, F.col(sec_col).alias("_s")).distinct().withColumn("_kind", F.lit(0))
    tgt = targets.select(
        *keys, F.col(sec_col).alias("_s"), F.lit(1).alias("_kind"), F.struct(*targets.columns).alias("_row")
    )
    both = cand.withColumn("_row", F.lit(None).cast(tgt.schema["_row"].dataType)).unionByName(tgt)
    placed = with_time_buckets(both, "_s", max(bucket, within), within, "behind")
    w = Window.partitionBy(*keys, BUCKET).orderBy("_s", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    last = F.max(F.when(F.col("_kind") == 0, F.col("_s"))).over(w)
    found = placed.withColumn("_last", last).where(F.col(OWN) & (F.col("_kind") == 1))
    match = F.when(F.col("_s") - F.col("_last") <= within, F.col("_last"))
    return found.select("_row.*", match.alias("match_sec"))


def sessions(
    events: DataFrame,
    keys: str | Sequence[str],
    gap: int,
    measures: dict[str, Column],
    sec_col: str = "sec",
    bucket: int = 86400,
    parts: int | None = None,
) -> DataFrame:
    """Gap-based sessions: a new session starts after more than ``gap`` seconds of inactivity.

    Returns ``*keys, start_sec, end_sec`` and the sum of each measure (a 0/1 or count column per
    event) per session. Two levels keep hot keys parallel: sessions are first cut inside each
    (key, day) bucket, then fragments whose boundary gap is at most ``gap`` are chained across
    buckets; the second level sees one row per fragment, not per event. Both levels sort and count their
    rows in memory; ``parts`` partitions, a number that follows the input, keep what a task holds small.
    """
    keys = _keys(keys)
    dealt = lambda df, *by: df.repartition(parts, *by) if parts else df
    per_second = events.groupBy(*keys, F.col(sec_col).alias("_s")).agg(
        *[F.sum(c.cast("bigint")).alias(name) for name, c in measures.items()]
    )
    bucketed = dealt(per_second.withColumn(BUCKET, F.floor(F.col("_s") / F.lit(bucket)).cast("bigint")), *keys, BUCKET)
    w1 = Window.partitionBy(*keys, BUCKET).orderBy("_s")
    gap1 = F.col("_s") - F.lag("_s").over(w1)
    frag_id = F.sum(F.when(gap1 <= gap, 0).otherwise(1)).over(w1.rowsBetween(Window.unboundedPreceding, 0))
    fragments = (
        bucketed.withColumn("_frag", frag_id)
        .groupBy(*keys, BUCKET, "_frag")
        .agg(F.min("_s").alias("_start"), F.max("_s").alias("_end"), *[F.sum(m).alias(m) for m in measures])
    )
    w2 = Window.partitionBy(*keys).orderBy("_start")
    gap2 = F.col("_start") - F.lag("_end").over(w2)
    session_id = F.sum(F.when(gap2 <= gap, 0).otherwise(1)).over(w2.rowsBetween(Window.unboundedPreceding, 0))
    return (
        dealt(fragments, *keys).withColumn("_sid", session_id)
        .groupBy(*keys, "_sid")
        .agg(F.min("_start").alias("start_sec"), F.max("_end").alias("end_sec"), *[F.sum(m).alias(m) for m in measures])
        .drop("_sid")
    )
