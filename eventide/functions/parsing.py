"""Field extraction and strict whole-number parsing.

The text formats this library reads are fixed-position: a line is split on a separator and
fields are taken by position. ``get`` returns null past the end of the array (``[]`` would raise
under ANSI mode), and numbers go through ``try_cast`` so an overflow is a null, not an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters allowed around a number or trimmed from a field: space, tab, CR and LF.
WHITESPACE_CLASS = "[ \\t\\r\\n]"
# An optional sign and ASCII digits, with optional surrounding whitespace.
WHOLE_NUMBER_PATTERN = f"^{WHITESPACE_CLASS}*[+-]?[0-9]+{WHITESPACE_CLASS}*$"


def field(parts: Column, position: int) -> Column:
    """The 1-based ``position`` of a split array, null when the array is shorter."""
    return F.get(parts, position - 1)


WHITESPACE = " \t\r\n"


def strip_ws(col: Column) -> Column:
    """Remove spaces, tabs, CR and LF at both ends (plain ``trim`` only removes spaces)."""
    return F.trim(col, F.lit(WHITESPACE))


def whole_number_text(col: Column) -> Column:
    """True when ``col`` is an optionally signed run of ASCII digits with optional whitespace."""
    return F.coalesce(col.rlike(WHOLE_NUMBER_PATTERN), F.lit(False))


def whole_number(col: Column, type_name: str = "bigint") -> Column:
    """Parse a strict whole number into ``type_name``; null when malformed or out of range."""
    return F.when(whole_number_text(col), strip_ws(col).try_cast(type_name))


def checked_number(col: Column, type_name: str = "bigint") -> Column:
    """Cast a field already known to be a whole number (by a line-level shape check); null only
    when it does not fit ``type_name``."""
    return strip_ws(col).try_cast(type_name)


def once(columns: dict[str, Column]) -> Column:
    """Generator producing ``columns`` as one output row per input row.

    Filters on the generated columns stay above the generator, so expensive parse expressions
    are evaluated exactly once per row instead of again inside every pushed-down predicate.
    """
    return F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))
