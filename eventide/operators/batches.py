"""Tables stored batch by batch, one Parquet partition for each.

A batch that is written again, after a stop or because it was delivered twice, replaces its own partition
and so changes nothing. Spark writes the new files aside and moves the whole partition into place when the
job succeeds: readers see all of a batch or none of it, and a failed job leaves the table as it was. Batches
can be written in any order and side by side. What several batches say about one key is put together when the
table is read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def put_batch(rows: DataFrame, path: str, batch_id: str | int) -> None:
    """Write ``rows`` as the partition ``batch_id`` of the table at ``path``, in place of an earlier one."""
    (rows.withColumn("batch_id", F.lit(str(batch_id))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all batches; none before the first batch."""
    try:
        return spark.read.schema(f"{schema}, batch_id string").parquet(path).drop("batch_id")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
