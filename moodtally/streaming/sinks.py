"""Idempotent streaming sinks on plain Parquet folders.

``foreachBatch`` may run a micro-batch twice (a restart after the sink wrote
but before the batch was committed).  Every writer here therefore writes only
that batch's rows into its own ``session_id=/batch_id=`` partition with
dynamic partition overwrite: a replay replaces its earlier output instead of
adding to it, and readers sum or pick across partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch_partition(
    df: DataFrame, path: str, session_id: str, batch_id: int, between: tuple[str, ...] = ()
) -> None:
    """Overwrite exactly the (session_id, batch_id) partition of ``path``.

    ``between`` names data columns that become partition levels between the
    session and the batch (for example an arrival hour); a replay of the
    batch writes the same folders again.
    """
    (
        df.withColumn("session_id", F.lit(session_id))
        .withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("session_id", *between, "batch_id")
        .parquet(path)
    )


class BatchPartitionWriter:
    """A ``foreachBatch`` function: transform the batch, write its partition.

    A micro-batch without rows writes nothing.  ``after_write`` is called with
    the batch id after the partition is written.
    """

    def __init__(
        self,
        path: str,
        session_id: str,
        transform: Callable[[DataFrame], DataFrame],
        after_write: Callable[[int], None] | None = None,
    ):
        self.path = path
        self.session_id = session_id
        self.transform = transform
        self.after_write = after_write

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(self.transform(batch), self.path, self.session_id, batch_id)
        if self.after_write is not None:
            self.after_write(batch_id)


def read_partitions(spark: SparkSession, path: str, schema: str, session_id: str | None = None) -> DataFrame:
    """All batch partitions written under ``path`` (optionally one session).

    ``schema`` declares the data columns, so that a run whose batches held no
    rows, or that never had a batch, reads as an empty table.
    """
    schema = f"{schema}, session_id string, batch_id bigint"
    empty = spark.createDataFrame([], schema)
    if not exists(spark, path):
        return empty
    df = spark.read.schema(schema).parquet(path).select(*empty.columns)
    if session_id is not None:
        df = df.where(F.col("session_id") == session_id)
    return df


def exists(spark: SparkSession, path: str) -> bool:
    from moodtally.session import path_exists

    return path_exists(spark, path)
