"""Intermediate tables in the shared folder, so that later steps survive a lost executor."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from eventide.session import delete_folder, new_work_dir

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and return it read back.

    The plan behind ``df`` is then never run again, neither by later steps nor after a failure, so its
    shuffle files go at once. The folder stays until the shared folder is cleaned, or the end of a
    function marked ``keeps_result_only``.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    if (made := _made.get()) is not None:
        made.append(path)
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def keeps_result_only(work: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Save the table that ``work(spark, ...)`` returns, then delete all tables that it saved on the way."""
    @wraps(work)
    def whole(spark: SparkSession, *rest) -> DataFrame:
        made: list[str] = []
        token = _made.set(made)
        try:
            result = work(spark, *rest)
        finally:
            _made.reset(token)
        result = saved(result, work.__name__)
        for path in made:
            delete_folder(spark, path)
        return result

    return whole
