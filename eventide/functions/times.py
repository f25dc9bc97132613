"""Event-time conversions. Results never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest epoch second a Spark timestamp (microseconds in a long) can hold.
MAX_TIMESTAMP_SECONDS = 9_223_372_036_854

# Strict access-log time: two-digit day, month, hour, minute, second and a four-digit year.
LOG_TIME_SHAPE = "^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\\z"


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """Epoch seconds to a timestamp; null when the value cannot be a timestamp."""
    in_range = seconds.between(-MAX_TIMESTAMP_SECONDS, MAX_TIMESTAMP_SECONDS)
    return F.when(in_range, F.timestamp_seconds(seconds))


def ts_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp (floor)."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("bigint")


def floor_seconds(seconds: Column, step: int) -> Column:
    """Start of the ``step``-second tumbling bucket holding ``seconds`` (epoch aligned)."""
    return seconds - F.pmod(seconds, F.lit(step))


def epoch_day(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def strict_log_time(text: Column) -> Column:
    """Parse ``dd/MM/yyyy:HH:mm:ss`` as UTC; null unless the shape and the date are exact.

    Components are checked by shape, then ``try_make_timestamp`` rejects impossible dates
    (day 32, 29 February of a common year, hour 24); second 60 is rejected explicitly because
    ``make_timestamp`` would roll it into the next minute.
    """
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    shaped = F.coalesce(text.rlike(LOG_TIME_SHAPE), F.lit(False))
    second = part(18, 2)
    made = F.try_make_timestamp(
        part(7, 4), part(4, 2), part(1, 2), part(12, 2), part(15, 2), second, F.lit("UTC")
    )
    return F.when(shaped & (second < 60), made)


def utc_label(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.S`` of ``ts`` in UTC, computed from epoch time so that no session
    time zone (or its daylight-saving switches) can shift it. Years past 9999 print in full."""
    micros = F.unix_micros(ts)
    secs = F.floor(micros / F.lit(1_000_000))
    day = F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))
    of_day = F.pmod(secs, F.lit(86400))
    tenths = F.floor(F.pmod(micros, F.lit(1_000_000)) / F.lit(100_000))
    return F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d.%d",
        F.year(day), F.month(day), F.dayofmonth(day),
        F.floor(of_day / 3600), F.floor(F.pmod(of_day, F.lit(3600)) / 60), F.pmod(of_day, F.lit(60)), tenths,
    )
