"""Removal of long byte strings that occur earlier in the corpus, by prefix-free parsing.

A rolling hash cuts texts into phrases at places that depend on nearby bytes only. Each phrase owns the
strings of ``length`` bytes that start in it and reaches to the end of the last one, so that every string
lies whole in one phrase, and equal strings lie in phrases cut around equal bytes. Highly repetitive
texts thus become a small dictionary of phrases and a parse that names them:

- a phrase that the dictionary holds from an earlier place repeats as a whole;
- different phrases cut around equal bytes may share some strings; only their suffixes are put in
  order, which brings equal strings together with the earliest first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.arrow_rows import map_texts
from eventide.llm.documents import read_documents
from eventide.llm.hashing import Text, text_bytes
from eventide.llm.storage import saved

TRIGGER = 32
STRETCH = 1 << 20
TOGETHER = 16
_PLACE = np.uint64(STRETCH - 1)


def phrases(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Starts, numbers of strings, trigger offsets and hashes, and content hashes of the phrases of a text.

    A string's trigger is its run of ``TRIGGER`` bytes of least hash, the first of equals. Consecutive
    strings with one trigger make a phrase. Texts over ``STRETCH`` strings are cut in stretches, which
    bounds the memory and at most cuts a phrase in two.
    """
    found = []
    for offset in range(0, len(data) - length + 1, STRETCH - length):
        part = data[offset: offset + STRETCH - 1]
        if len(part) < length:
            break
        text = Text(part)
        grams = text.grams(TRIGGER)
        ranked = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        span, width = length - TRIGGER + 1, 1
        least = ranked
        while width * 2 <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < span:
            least = np.minimum(least[: len(least) - (span - width)], least[span - width:])
        at = (least & _PLACE).astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        counts = np.diff(np.append(starts, len(at)))
        found.append((starts + offset, counts, at[starts] - starts, grams[at[starts]], text.between(starts, starts + counts + length - 1)))
    if not found:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def packed_texts(rows: DataFrame, key: str, text: str) -> DataFrame:
    """``id`` and ``packed``, the compressed text, which halves what joins move."""
    def packed(keys: list, texts: list) -> dict:
        return {"id": pa.array(keys), "packed": [zstandard.compress((value or "").encode(), 1) for value in texts]}

    return map_texts(rows, key, text, packed, f"id {rows.schema[key].dataType.simpleString()}, packed binary")


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.uint8)


def parse(rows: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """One row per phrase: id, start, n, ahead (bytes up to the trigger), trigger, content, ``sure`` (known to repeat an earlier one).

    Repeats within the rows of one call are settled here, so that a phrase of very many copies reaches
    the shuffle once per call; they get a trigger of their own, which spreads them.
    """
    def parsed(keys: list, texts: list) -> dict:
        cut = [phrases(text_bytes(value), length) for value in texts]
        ids = np.repeat(np.arange(len(keys)), [len(c[0]) for c in cut])
        starts, counts, ahead, triggers, contents = (np.concatenate(column) for column in zip(*cut, strict=True))
        place = np.argsort(np.array(keys), kind="stable").argsort(kind="stable")[ids]
        order = np.lexsort((starts, place, contents))
        sure = np.zeros(len(order), bool)
        sure[order[1:]] = contents[order[1:]] == contents[order[:-1]]
        triggers = np.where(sure, contents + starts.astype(np.uint64) * np.uint64(2 * STRETCH + 1) + ids.astype(np.uint64), triggers)
        return {"id": pa.array(keys).take(pa.array(ids)), "start": starts.astype(np.int32), "n": counts.astype(np.int32),
                "ahead": ahead.astype(np.int16), "trigger": triggers.view(np.int64), "content": contents.view(np.int64), "sure": sure}

    kind = rows.schema[key].dataType.simpleString()
    return map_texts(rows, key, text, parsed, f"id {kind}, start int, n int, ahead short, trigger long, content long, sure boolean")


def repeated_strings(rows: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """``id``, ``start``, ``n``: runs of starts of strings that also start earlier."""
    same, alike = Window.partitionBy("trigger", "content").orderBy("id", "start"), Window.partitionBy("trigger")
    told = parse(rows, key, text, length).withColumns({
        "again": F.col("sure") | (F.row_number().over(same) > 1),
        "open": F.min("content").over(alike) != F.max("content").over(alike)})
    told = saved(told.where("again or open").select("id", "start", "n", "ahead", "trigger", "again"), "phrases")
    whole = told.where("again").select("id", "start", "n")

    def suffixes(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
                starts, counts, ahead, triggers = (np.array([x[name] for x in row["open"]]) for name in ("start", "n", "ahead", "trigger"))
                within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                at = np.repeat(starts, counts) + within
                strings = Text(_unpacked(row["packed"])).between(at, at + length)
                # Equal strings have their trigger equally far ahead, so they meet in the same spot.
                spot = np.repeat(triggers, counts) + (np.repeat(ahead, counts) - within) // TOGETHER
                cuts = np.flatnonzero(np.concatenate([[True], (spot[1:] != spot[:-1]) | (within[1:] == 0)]))
                yield pa.RecordBatch.from_pydict({
                    "id": pa.array([row["id"]] * len(cuts)), "start": at[cuts].astype(np.int32), "spot": spot[cuts],
                    "strings": pa.ListArray.from_arrays(np.append(cuts, len(at)).astype(np.int32), strings.view(np.int64))})

    kind = rows.schema[key].dataType.simpleString()
    unsure = told.where("not again").groupBy("id").agg(F.collect_list(F.struct("start", "n", "ahead", "trigger")).alias("open"))
    strings = packed_texts(rows, key, text).join(unsure, "id").mapInArrow(suffixes, f"id {kind}, start int, spot long, strings array<long>")
    earlier = Window.partitionBy("spot", "string").orderBy("id", "start")
    single = (strings.repartition("spot").select("id", "start", "spot", F.posexplode("strings").alias("k", "string"))
              .select("id", (F.col("start") + F.col("k")).alias("start"), "spot", "string")
              .withColumn("place", F.row_number().over(earlier)).where("place > 1").select("id", "start", F.lit(1).alias("n")))
    return whole.unionByName(single)


def without_repeats(rows: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """``key``, kept (binary), n_bytes, n_removed and n_spans of every row.

    A byte goes if a string of ``length`` bytes covers it that also starts earlier: in a row of smaller
    ``key``, or before in the same text. Strings are judged on the input and may overlap. ``key`` must be
    unique; a null text is empty.
    """
    found = saved(repeated_strings(rows, key, text, length), "repeats")
    runs = found.groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("counts"))

    def cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for k in range(batch.num_rows):
                data = _unpacked(batch.column(1)[k].as_py())
                edges = np.zeros(len(data) + 1, np.int64)
                if batch.column(2)[k].is_valid:
                    starts, counts = (np.array(batch.column(c)[k].as_py()) for c in (2, 3))
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + counts + length - 1, -1)
                gone = np.cumsum(edges)[:-1] > 0
                yield pa.RecordBatch.from_pydict({
                    "id": [batch.column(0)[k].as_py()], "kept": [data[~gone].tobytes()], "n_bytes": [len(data)],
                    "n_removed": [int(gone.sum())], "n_spans": [int((gone & ~np.append(False, gone[:-1])[: len(gone)]).sum())]})

    kind = rows.schema[key].dataType.simpleString()
    return (packed_texts(rows, key, text).join(runs, "id", "left")
            .mapInArrow(cut, f"id {kind}, kept binary, n_bytes long, n_removed long, n_spans long").withColumnRenamed("id", key))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing strings of 100 bytes that occur earlier leaves of every document."""
    return without_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
