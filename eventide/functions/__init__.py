"""Column expressions shared by the jobs. All are built-in Spark expressions (codegen, no Python)."""

from eventide.functions.parsing import field, strip_ws, whole_number, whole_number_text
from eventide.functions.times import (
    epoch_day,
    epoch_seconds_to_ts,
    floor_seconds,
    strict_log_time,
    ts_seconds,
    utc_label,
)

__all__ = [
    "field",
    "strip_ws",
    "whole_number",
    "whole_number_text",
    "epoch_day",
    "epoch_seconds_to_ts",
    "floor_seconds",
    "strict_log_time",
    "ts_seconds",
    "utc_label",
]
