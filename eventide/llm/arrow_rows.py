"""Texts inside tasks: one numpy result per text, without a JVM-side loop over its words or bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_AT_ONCE = 256


def map_texts(rows: DataFrame, key: str, text: str, work: Callable[[list, list], dict], schema: str) -> DataFrame:
    """Apply ``work(keys, texts)`` to up to ``ROWS_AT_ONCE`` rows at a time; it returns columns by name.

    Only ``key`` and ``text`` are read, so other columns can't clash. The results of each call are
    passed on at once, which bounds the memory by the texts of one call.
    """
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                columns = work(part.column(0).to_pylist(), part.column(1).to_pylist())
                yield pa.RecordBatch.from_pydict(columns)

    return rows.select(F.col(key), F.col(text)).mapInArrow(batches, schema)
