"""Repair of conversations: blank and repeated turns go, and roles alternate again, at the least cost.

Turns are put in order by range, so that a very long conversation lies in many partitions. Each block of its
turns is worked on in a task of its own; between blocks only a few costs and states are passed on.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from eventide.llm.storage import saved
from eventide.llm.turn_edits import block_costs, block_edits, costs_at_ends, states_before

SPACE = " \t\n\x0b\f\r"
#: Blocks have at least this many turns, and at most about the square root of the longest conversation's.
LEAST_BLOCK = 256
LEGAL_PAIRS = {"su", "ua", "au"}
COSTS = ArrayType(LongType())


@F.pandas_udf(COSTS)
def _block_costs(letters: pd.Series) -> pd.Series:
    return letters.map(block_costs)


@F.pandas_udf(ArrayType(COSTS))
def _costs_at_ends(blocks: pd.Series) -> pd.Series:
    return blocks.map(lambda found: [list(c) for c in costs_at_ends(found)])


@F.pandas_udf(ArrayType(StructType().add("state", IntegerType()).add("edits", ArrayType(StringType()))))
def _block_edits(letters: pd.Series, after: pd.Series, last: pd.Series) -> pd.Series:
    found = [block_edits(a, tuple(b.tolist()), c) for a, b, c in zip(letters, after, last, strict=True)]
    return pd.Series([[{"state": state, "edits": edits} for state, edits in block] for block in found])


@F.pandas_udf(ArrayType(IntegerType()))
def _states_before(ends: pd.Series) -> pd.Series:
    return ends.map(states_before)


def ordered_turns(rows: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """All turns with ``place``, which rises by conversation and turn (null first) without gaps in a partition.

    Turns with one number are put in order by role and text. Copies may lie in several partitions.
    """
    named = rows.select(F.col(key).alias("key"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                        F.coalesce(text, F.lit("")).alias("text"), F.monotonically_increasing_id().alias("copy"))
    order = ["key", F.col("turn").asc_nulls_first(), "role", F.substring("text", 1, 64), F.xxhash64("text"), "copy"]
    return (named.repartitionByRange(*order).sortWithinPartitions(*order).drop("copy")
            .withColumn("place", F.monotonically_increasing_id()))


def turn_faults(turns: DataFrame) -> DataFrame:
    """``key, place, fault, letter`` of each turn; ``fault`` is its first of blank, duplicate and truncated, or null."""
    trimmed = F.rtrim("text", F.lit(SPACE))
    said = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    marks = turns.select("key", "place", said.alias("said"), F.left("role", F.lit(1)).alias("initial"), (trimmed == "").alias("blank"),
                         F.right(trimmed, F.lit(1)).isin(".", "!", "?").alias("ended"))
    repeated = marks.groupBy(F.col("key").alias("same_key"), F.col("said").alias("same_said")).agg(
        F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    same = F.col("key").eqNullSafe(F.col("same_key")) & (F.col("said") == F.col("same_said"))
    fault = F.when(F.col("blank"), "blank").when(F.col("place") > F.col("first"), "duplicate").when(~F.col("ended"), "truncated")
    letter = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    return (marks.join(repeated, same, "left").select("key", "place", "initial", fault.alias("fault"))
            .select("key", "place", "fault", F.when(F.col("fault").isin("blank", "duplicate"), "x")
                    .when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter).alias("letter")))


def _joined(items: Column) -> Column:
    """Collected ``(place, value)`` pairs in order of place, as an array of values."""
    return F.transform(F.array_sort(F.collect_list(items)), lambda x: x["value"])


def cheapest_edits(faults: DataFrame, least_block: int) -> DataFrame:
    """``place`` of each turn and its ``edits``: pairs of an edit's letter and the first letter of the role it gives."""
    longest = faults.groupBy("key").count().agg(F.max("count")).first()[0] or 1
    turns = max(least_block, math.isqrt(longest))
    block = F.shiftright("place", turns.bit_length() - 1)
    blocks = saved(faults.groupBy("key", block.alias("block")).agg(
        F.min("place").alias("start"), F.array_join(_joined(F.struct("place", F.col("letter").alias("value"))), "").alias("letters")), "blocks")
    by_conversation = lambda table, value: table.groupBy("key").agg(
        F.array_sort(F.collect_list("start")).alias("starts"), _joined(F.struct("start", value.alias("value"))).alias("found"))
    each = lambda table, value: table.select(F.explode(F.arrays_zip("starts", value.alias("value"), "last")).alias("b")).select(
        F.col("b.starts").alias("start"), "b.value", "b.last")
    last = F.transform("starts", lambda s: s == F.element_at("starts", -1)).alias("last")
    costs = by_conversation(blocks.select("key", "start", _block_costs("letters").alias("costs")), F.col("costs"))
    ahead = each(costs.select("starts", _costs_at_ends("found").alias("after"), last), F.col("after"))
    walks = saved(blocks.join(ahead, "start").select("key", "start", _block_edits("letters", "value", "last").alias("walks")), "walks")
    ends = by_conversation(walks, F.col("walks.state"))
    states = each(ends.select("starts", _states_before("found").alias("states"), last), F.col("states"))
    return walks.join(states, "start").select("start", F.posexplode(F.get("walks", F.col("value"))["edits"]).alias("at", "edits")).select(
        (F.col("start") + F.col("at")).alias("place"), "edits")


def repaired_turns(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                   least_block: int = LEAST_BLOCK) -> DataFrame:
    """One row per edit, in order of ``place, step``: ``key, place, step, edit, role, text, turn, found_role, fault, cost``.

    ``edit`` is K (kept), R (given the role user or assistant), D (deleted) or I (inserted without text). ``role`` and
    ``text`` are those after the edit; ``turn``, ``found_role`` and ``fault`` describe the turn before it and are null for
    inserted ones. A repaired conversation is all rows but D. Null roles and texts count as empty, and rows without a
    key form one conversation. An empty table gives no rows.
    """
    turns = saved(ordered_turns(rows, key, turn, role, text), "turns")
    faults = saved(turn_faults(turns), "faults")
    steps = F.posexplode(F.regexp_extract_all("edits", F.lit("(..)"), 1)).alias("step", "pair")
    found = (turns.join(faults.select("place", "fault"), "place").join(cheapest_edits(faults, least_block), "place")
             .select("*", steps).withColumn("edit", F.left("pair", F.lit(1))))
    inserted = F.col("edit") == "I"
    given = F.when(F.right("pair", F.lit(1)) == "u", "user").otherwise("assistant")
    late = F.coalesce(F.col("fault") == "truncated", F.lit(False)) & F.col("edit").isin("K", "R")
    costs = F.when(F.col("edit") == "D", 3).when(F.col("edit").isin("I", "R"), 2).otherwise(0) + late.cast("int")
    own = lambda c: F.when(~inserted, F.col(c))
    return found.select(
        F.col("key").alias(key), "place", "step", "edit", F.when(F.col("edit").isin("I", "R"), given).otherwise(F.col("role")).alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"), own("turn").alias("turn"), own("role").alias("found_role"),
        own("fault").alias("fault"), costs.cast("long").alias("cost"))


class _Summary:
    """What is known of one conversation while its edits pass by; texts are hashed, not kept."""

    COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def __init__(self) -> None:
        self.counts, self.edits, self.digest, self.kept = dict.fromkeys(self.COLUMNS, 0), [], hashlib.sha256(), False
        self.turn, self.initial = None, None

    def add(self, edit: str, role: str, text: str, turn: int | None, found_role: str | None, fault: str | None, cost: int) -> None:
        self.edits.append(edit)
        self.counts["cost"] += cost
        if fault:
            self.counts[fault] += 1
        if edit != "D":
            self.digest.update(("\n" if self.kept else "").encode() + f"{role}:{text}".encode())
            self.kept = True
        if found_role is not None:
            if self.initial is not None and self.initial + found_role[:1] not in LEGAL_PAIRS:
                self.counts["illegal"] += 1
            self.initial = found_role[:1]
        if turn is not None:
            self.counts["gaps"] += max(turn - self.turn - 1, 0) if self.turn is not None else 0
            self.turn = turn

    def row(self, key: object) -> dict:
        return {"key": key, **self.counts, "audit": "".join(self.edits), "repaired_sha256": self.digest.hexdigest()}


def conversation_audits(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation: counts of its faults, the cost and letters of its edits, and a hash of the repaired text.

    ``gaps`` counts missing turn numbers, ``illegal`` pairs of neighbours whose roles can't follow each other. A hash
    needs its texts in order, so the texts of one conversation stream through one task, which keeps none of them.
    """
    fields = ["edit", "role", "text", "turn", "found_role", "fault", "cost"]

    rows = repaired.select(F.col(key).alias("key"), "place", "step", *fields)
    out = StructType().add("key", rows.schema["key"].dataType)
    for name in _Summary.COLUMNS:
        out = out.add(name, LongType())
    out = out.add("audit", StringType()).add("repaired_sha256", StringType())
    schema = to_arrow_schema(out)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, summary, done = None, None, []
        for batch in batches:
            columns = [batch.column(k).to_pylist() for k in range(1 + len(fields))]
            for name, *values in zip(*columns, strict=True):
                if summary is None or name != current:
                    if summary:
                        done.append(summary.row(current))
                    current, summary = name, _Summary()
                summary.add(*values)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if summary:
            yield pa.RecordBatch.from_pylist([summary.row(current)], schema)

    return (rows.repartition("key").sortWithinPartitions("key", "place", "step").select("key", *fields)
            .mapInArrow(work, out).withColumnRenamed("key", key))
