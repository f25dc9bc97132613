"""Behaviour lines: ``user_id,item_id,category_id,behavior,epoch_seconds``.

No header and no quoting; extra fields are ignored. A line is valid when it has at least five
comma-separated fields and fields 1, 2, 3 and 5 are whole numbers (optional sign, optional
whitespace around, fitting bigint; field 3 fitting int). Malformed lines are never dropped
silently: they are routed to a quarantine with a reason, or fail the run on request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import epoch_seconds_to_ts, field, strip_ws
from eventide.functions.parsing import WHITESPACE_CLASS, checked_number, once

BEHAVIOR_COLUMNS = ["line_id", "user_id", "item_id", "category_id", "behavior", "ts"]
QUARANTINE_COLUMNS = ["line_id", "value", "reason"]


# Shape of a valid line: whole numbers (optional sign and surrounding spaces, tabs, CR, LF)
# in fields 1, 2, 3 and 5, any text without commas in field 4, then a comma or the end.
_NUMBER = f"{WHITESPACE_CLASS}*[+-]?[0-9]+{WHITESPACE_CLASS}*"
BEHAVIOR_LINE_SHAPE = f"^{_NUMBER},{_NUMBER},{_NUMBER},[^,]*,{_NUMBER}(,|$)"


def _behavior_fields(value: Column, parts: Column, shaped: Column, trim: bool) -> dict[str, Column]:
    raw = [field(parts, i) for i in range(1, 6)]
    user_id = F.when(shaped, checked_number(raw[0], "bigint"))
    item_id = F.when(shaped, checked_number(raw[1], "bigint"))
    category_id = F.when(shaped, checked_number(raw[2], "int"))
    seconds = F.when(shaped, checked_number(raw[4], "bigint"))
    ts = epoch_seconds_to_ts(seconds)
    reason = (
        F.when(value.isNull(), F.lit("null_value"))
        .when(value == "", F.lit("empty"))
        .when(F.size(parts) < 5, F.lit("too_few_fields"))
        .when(user_id.isNull() | item_id.isNull() | category_id.isNull() | ts.isNull(), F.lit("bad_number"))
    )
    return {
        "user_id": user_id,
        "item_id": item_id,
        "category_id": category_id,
        "behavior": strip_ws(raw[3]) if trim else raw[3],
        "ts": ts,
        "sec": seconds,
        "reason": reason,
    }


def parse_behavior_lines(lines: DataFrame, trim: bool = False, value_col: str = "value") -> DataFrame:
    """Add the typed behaviour fields and ``reason`` (null for valid lines) to ``lines``.

    One anchored regular expression checks the shape of the whole line; fields are then cut
    with ``split`` and cast, and a cast can only fail on overflow. The split array and the shape
    flag are computed in a projection of their own (Catalyst keeps it separate because they are
    used many times), and the parsed fields come out of a one-row ``inline`` generator, so a
    later filter on ``reason`` is not pushed down and re-evaluated: each line is parsed once.

    With ``trim`` the behaviour loses surrounding spaces, tabs, CR and LF, as topic producers
    pad fields (numbers may carry whitespace either way); its case is kept.
    """
    value = F.col(value_col)
    staged = lines.select(
        "*",
        F.split(value, ",", -1).alias("_parts"),
        F.coalesce(value.rlike(BEHAVIOR_LINE_SHAPE), F.lit(False)).alias("_shaped"),
    )
    parsed = _behavior_fields(value, F.col("_parts"), F.col("_shaped"), trim)
    return staged.select(*lines.columns, once(parsed))


def fail_on_malformed(parsed: DataFrame, what: str = "behaviour line", id_col: str = "line_id") -> DataFrame:
    """Make the run fail on the first malformed row instead of quarantining it."""
    message = F.concat(F.lit(f"malformed {what} "), F.col(id_col).cast("string"), F.lit(": "), F.col("reason"))
    return parsed.withColumn("reason", F.when(F.col("reason").isNotNull(), F.raise_error(message)))


def behaviors(lines: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Typed behaviour rows of the valid lines: ``line_id, user_id, item_id, category_id, behavior, ts``.

    ``on_error="fail"`` raises on the first malformed line; the default leaves malformed lines
    to ``behavior_quarantine``.
    """
    parsed = parse_behavior_lines(lines)
    if on_error == "fail":
        parsed = fail_on_malformed(parsed)
    elif on_error != "quarantine":
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    return parsed.where(F.col("reason").isNull()).select(*BEHAVIOR_COLUMNS)


def behavior_events(lines: DataFrame) -> DataFrame:
    """Valid behaviour rows plus ``sec``, the event time in epoch seconds, for time arithmetic."""
    parsed = parse_behavior_lines(lines)
    return parsed.where(F.col("reason").isNull()).select(*BEHAVIOR_COLUMNS, "sec")


def behavior_quarantine(lines: DataFrame) -> DataFrame:
    """Malformed lines with their text unchanged and the reason: empty, too_few_fields, bad_number."""
    parsed = parse_behavior_lines(lines)
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def views(behavior_rows: DataFrame, behavior: str = "pv") -> DataFrame:
    """Rows whose behaviour equals ``behavior`` exactly (case-sensitive, untrimmed)."""
    return behavior_rows.where(F.col("behavior") == F.lit(behavior))
