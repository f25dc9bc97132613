"""Web server access log lines: ``ip user - dd/MM/yyyy:HH:mm:ss zone METHOD url [status bytes]``.

Lines are split at every single space, so two spaces make an empty field. A line is valid with at
least 7 fields and a strict ``dd/MM/yyyy:HH:mm:ss`` time in field 4, read as UTC. Fields 3, 5 and
those after 7 are ignored; a trailing CR stays part of the last field. Bracketed Common Log Format
times are malformed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions import field, strict_log_time
from eventide.functions.parsing import once
from eventide.sources.behavior import fail_on_malformed

REQUEST_COLUMNS = ["line_id", "ip", "user", "ts", "method", "url"]
QUARANTINE_COLUMNS = ["line_id", "value", "reason"]


def parse_access_log(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``ip, user, ts, method, url, status`` and ``reason`` (null for valid lines) to ``lines``.

    ``status`` is the response code of lines that have one of exactly three digits; a line without it is valid.

    The split array is computed in its own projection and the parsed fields come out of a
    one-row generator, so each line is split and its time parsed once (see
    :func:`eventide.sources.behavior.parse_behavior_lines`).
    """
    value = F.col(value_col)
    staged = lines.select("*", F.split(value, " ", -1).alias("_parts"))
    parts = F.col("_parts")
    ts = strict_log_time(field(parts, 4))
    reason = (
        F.when(value.isNull(), F.lit("null_value"))
        .when(value == "", F.lit("empty"))
        .when(F.size(parts) < 7, F.lit("too_few_fields"))
        .when(ts.isNull(), F.lit("bad_time"))
    )
    parsed = {
        "ip": field(parts, 1),
        "user": field(parts, 2),
        "ts": ts,
        "method": field(parts, 6),
        "url": field(parts, 7),
        "status": F.when(field(parts, 8).rlike(r"\A[0-9]{3}\z"), field(parts, 8).try_cast("int")),
        "reason": reason,
    }
    return staged.select(*lines.columns, once(parsed))


def requests(lines: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Typed request rows of the valid lines: ``line_id, ip, user, ts, method, url``."""
    parsed = parse_access_log(lines)
    if on_error == "fail":
        parsed = fail_on_malformed(parsed, "access log line")
    elif on_error != "quarantine":
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    return parsed.where(F.col("reason").isNull()).select(*REQUEST_COLUMNS)


def access_log_quarantine(lines: DataFrame) -> DataFrame:
    """Malformed lines with their text and the reason: empty, too_few_fields, bad_time."""
    return parse_access_log(lines).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
