"""Session helpers: where jobs keep checkpoints, models and written tables.

Streaming checkpoints, saved models and lineage-cutting tables must live in a
folder every executor can reach.  On a cluster that folder is the one named by
``spark.checkpoint.dir``; we read it from the session and never invent a
machine-local folder there.  Only a local-mode session with no setting (unit
tests, a laptop) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def large_cluster_settings(shuffle_partitions: int = 8000) -> dict[str, str]:
    """Session settings suited to feeds of many terabytes.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones at run time; RocksDB keeps streaming state (de-duplication keys,
    open windows) off the JVM heap; UTC makes day and hour buckets stable.
    Set them when building the session, before a stream's first checkpoint
    (the state partition count is fixed by it).
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.session.timeZone": "UTC",
    }


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint dir).  When it
    is unset and the master is local, a new temporary folder is created and
    registered as the checkpoint dir; on a cluster an unset value is an error.
    """
    path = spark.conf.get(_CONF_KEY, None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if path:
        if not context_dir:
            spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    if context_dir:
        return context_dir.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    path = tempfile.mkdtemp(prefix="moodtally-")
    spark.conf.set(_CONF_KEY, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work dir for one run of one job."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, name: str, *parts: str) -> str:
    """A folder under the work dir whose name depends only on its inputs.

    Used for artefacts that a later call may reuse, such as the model trained
    from one corpus folder.
    """
    tag = uuid.uuid5(uuid.NAMESPACE_URL, "|".join(parts)).hex
    return f"{work_dir(spark)}/{name}/{tag}"


def write_table(spark: SparkSession, df, name: str):
    """Write ``df`` as a new Parquet table under the work dir and read it back.

    Used by jobs whose output is a table others read (quarantines, keyed
    tables); reading it back also cuts the lineage.
    """
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path``, which may hold wildcards, exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.globStatus(hpath))


def modified_at(spark: SparkSession, path: str) -> int:
    """When ``path`` was last changed, in milliseconds since 1970."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).getModificationTime()


__all__ = ["large_cluster_settings", "work_dir", "run_dir", "stable_dir", "write_table", "path_exists", "modified_at"]
