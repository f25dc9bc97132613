"""Text leaderboards: one block of text per window from a top-N ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import utc_label


def leaderboard(
    ranked: DataFrame,
    line: Column,
    rule_width: int,
    blank_line_after: bool,
) -> DataFrame:
    """Render each window of ``ranked`` (``window_end``, ``rank`` and the columns ``line`` uses)
    as ``window_end, report``.

    The report is a rule of ``rule_width`` '=' characters, ``Time: `` and the window end in UTC
    (``yyyy-MM-dd HH:mm:ss.S``), one ``line`` per rank (best first), and the rule again; every
    line ends with LF, and ``blank_line_after`` adds one empty line. A window holds at most N
    ranked rows, so gathering them into one row is bounded by the ranking size.
    """
    rule = "=" * rule_width + "\n"
    lines = ranked.groupBy("window_end").agg(
        F.sort_array(F.collect_list(F.struct(F.col("rank"), line.alias("text")))).alias("_lines")
    )
    body = F.array_join(F.transform("_lines", lambda x: x["text"]), "")
    report = F.concat(
        F.lit(rule),
        F.lit("Time: "),
        utc_label(F.col("window_end")),
        F.lit("\n"),
        body,
        F.lit(rule + ("\n" if blank_line_after else "")),
    )
    return lines.select("window_end", report.alias("report"))


def item_report_line() -> Column:
    """Item style: ranks printed from 0, ``No0: GoodsId=<item> ViewCount=<cnt>``."""
    return F.concat(
        F.lit("No"), (F.col("rank") - 1).cast("string"), F.lit(": GoodsId="), F.col("item_id").cast("string"),
        F.lit(" ViewCount="), F.col("cnt").cast("string"), F.lit("\n"),
    )


def url_report_line() -> Column:
    """URL style: ranks printed from 1, ``No1: URL: <url> Views: <cnt>``."""
    return F.concat(
        F.lit("No"), F.col("rank").cast("string"), F.lit(": URL: "), F.col("url"),
        F.lit(" Views: "), F.col("cnt").cast("string"), F.lit("\n"),
    )
