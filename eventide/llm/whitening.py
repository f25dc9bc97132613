"""Whitening of embeddings: unit variance along the main directions, no correlation between them.

Blocks of centred rows are reduced to triangles in their tasks, and triangles to one, which has a row per
dimension. The driver only solves that triangle (``qd_solver``); rows never leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.qd_solver import principal_directions, triangle
from eventide.llm.storage import saved
from eventide.sources.tables import read_table

#: Entries become whole numbers, so that sums are exact and equal vectors are told apart from near ones.
STEPS, OFFSET = 64, 1_000_000
#: Triangles that one task joins into one.
JOINED = 16
ROWS_AT_ONCE = 4_096
LARGEST = float(2 ** 63)


def whole_entries(vector: str | Column) -> Column:
    """``vector`` on a grid of ``1 / STEPS``; null for a vector that is null or has a null or non-finite entry."""
    entry = lambda c: F.floor(STEPS * c.cast("double")) + OFFSET
    finite = lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False))
    return F.when(F.forall(vector, finite), F.transform(vector, entry))


def _matrix(column: pa.ListArray, kind: type) -> np.ndarray:
    return column.flatten().to_numpy().astype(kind).reshape(len(column), -1)


def triangles(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The triangular factor of all ``of(vectors)``, for ``rows`` of one array column.

    Each task passes on at most one triangle, whatever it reads, and ``JOINED`` of them meet in a task of the
    next level until one is left.
    """
    def step(make: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = None
            for batch in batches:
                for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                    part = make(_matrix(batch.column(0).slice(start, ROWS_AT_ONCE), float))
                    found = triangle(part if found is None else np.vstack([found, part]))
            if found is not None:
                yield pa.RecordBatch.from_pydict({"row": list(found)})
        return work

    level, parts = rows.mapInArrow(step(of), "row array<double>"), rows.rdd.getNumPartitions()
    while parts > 1:
        parts = -(-parts // JOINED)
        level = level.repartition(parts).mapInArrow(step(lambda x: x), "row array<double>")
    return np.array([r[0] for r in level.collect()])


def whitened_components(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", most: int = 16) -> DataFrame:
    """Each vector along up to ``most`` main directions: ``key, component, n, deviation, whitened, explained, identity_error``.

    Directions come from the distinct vectors, so copies don't pull them. ``deviation`` is the squared distance
    from the mean in units of ``1 / n``, exact, and null beyond what a long holds. Vectors that are null or have a
    null or non-finite entry are left out, as are directions without variance; without any variance, or in an empty
    table, there are no rows. All vectors must have one length. Rows with equal keys each get their own rows.
    """
    spark = rows.sparkSession
    whole = rows.select(F.col(key).alias("key"), whole_entries(vector).alias("x")).where("x is not null")
    fit = saved(whole.select("x").distinct(), "whitening-fit")
    sums = fit.select(F.posexplode("x")).groupBy("pos").agg(F.count("*").alias("n"), F.sum("col").alias("sum")).orderBy("pos").collect()
    empty = spark.createDataFrame([], f"{key} {rows.schema[key].dataType.simpleString()}, component int, n long, "
                                      "deviation long, whitened double, explained double, identity_error double")
    if not sums:
        return empty
    n, total = sums[0]["n"], np.array([r["sum"] for r in sums], dtype=np.int64)
    if any(r["n"] != n for r in sums):
        raise ValueError("vectors of different lengths can't be whitened together")
    base, rest = total // n, total % n
    centred = lambda x: (x - base) - rest / n
    values, found = principal_directions(triangles(fit, centred), most)
    count = found.shape[1]
    if not count:
        return empty
    towards = found / np.sqrt(values[:count] / n)
    again = triangles(fit, lambda x: centred(x) @ towards)
    error = float(np.abs(again.T @ again / n - np.eye(count)).max())
    explained = (values[:count] / values.sum()).tolist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                x = _matrix(part.column(1), np.int64)
                fits = ((centred(x) * n) ** 2).sum(axis=1) < LARGEST * 0.999
                deviation = ((n * (x - base) - rest) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_pydict({
                    "key": part.column(0), "deviation": pa.array(deviation, mask=~fits), "values": list(centred(x) @ towards)})

    kind = whole.schema["key"].dataType.simpleString()
    projected = whole.mapInArrow(project, f"key {kind}, deviation long, values array<double>")
    shares = F.array(*map(F.lit, explained))
    return (projected.select("key", "deviation", F.posexplode("values").alias("at", "whitened"))
            .select(F.col("key").alias(key), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable vector along its 16 main directions."""
    return whitened_components(read_table(spark, data_dir, "embeddings"))
