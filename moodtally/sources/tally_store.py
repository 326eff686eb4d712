"""A versioned, key-bucketed tally table on plain Parquet.

Layout under ``root``::

    v-<id>-b<buckets>/bucket=<b>/part-*.parquet   one folder per version
    _folded/v-<id>-b<buckets>/part-*.parquet      sessions that the version holds
    _published/<number>                           names the folder of that version

A version's data is written completely before its marker is created, and
readers use the newest marker, so a reader sees either the old or the new
table, never half of a write.  A marker can be created only once: of two
merges that started from the same version, one publishes the next number and
the other starts again from it, so neither is lost.

Rows are partitioned by ``bucket = pmod(xxhash64(key), buckets)``, with the
bucket count sized to the table (about 200,000 rows each), and sorted by key
inside each file.  A key's rows therefore live in exactly one
partition: a lookup reads only that folder (the bucket of a literal key is
folded to a constant and pruned), and within it Parquet min/max statistics on
``key`` skip unrelated row groups.  Hashing ties the folder count to the
table size rather than to the number of keys.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtally.operators.joins import broadcast_if_small
from moodtally.operators.tally import merge_tallies
from moodtally.session import path_exists
from moodtally.sources.versions import MERGE_ATTEMPTS, VersionConflict, announce, newest

FOLDED = "_folded"
ROWS_PER_BUCKET = 200_000
MAX_BUCKETS = 4096


def bucket_of(key, buckets: int) -> Column:
    """The storage bucket of a key column or literal."""
    col = F.col(key) if isinstance(key, str) and key == "key" else (key if isinstance(key, Column) else F.lit(key))
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int")


def bucket_count(rows: int) -> int:
    """Buckets for a table of ``rows`` rows: about ROWS_PER_BUCKET each."""
    return max(1, min(MAX_BUCKETS, -(-rows // ROWS_PER_BUCKET)))


def publish(
    spark: SparkSession,
    df: DataFrame,
    root: str,
    buckets: int | None = None,
    sessions: DataFrame | None = None,
    number: int | None = None,
) -> str:
    """Write ``df`` (with a ``key`` column) as a new version; return its path.

    Without ``buckets`` the count follows the table size, so a small store is
    not split into many tiny files and a large one keeps buckets moderate.
    ``sessions`` (``session_id``) are those whose counts the version holds.
    ``number`` is the version's number; without it, the next one.
    """
    number = number or newest(spark, root)[0] + 1
    df = df.persist()
    try:
        buckets = buckets or bucket_count(df.count())
        version = f"v-{uuid.uuid4().hex}-b{buckets}"
        path = f"{root}/{version}"
        (
            df.withColumn("bucket", bucket_of("key", buckets))
            .repartition("bucket")
            .sortWithinPartitions("bucket", "key")
            .write.partitionBy("bucket")
            .parquet(path)
        )
    finally:
        df.unpersist()
    if sessions is not None:
        sessions.write.parquet(f"{root}/{FOLDED}/{version}")
    announce(spark, root, number, version)
    return path


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest published version, or None."""
    return newest(spark, root)[1]


def buckets_of_version(path: str) -> int:
    return int(path.rsplit("-b", 1)[1])


def read_current(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The newest published version, or that at ``path`` (with its ``bucket`` column)."""
    path = path or current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no published version under {root}")
    return spark.read.option("basePath", path).parquet(path)


def lookup(spark: SparkSession, root: str, key: str) -> DataFrame:
    """One key's rows; only that key's bucket folder is read."""
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no published version under {root}")
    buckets = buckets_of_version(path)
    table = spark.read.option("basePath", path).parquet(path)
    return table.where((F.col("bucket") == bucket_of(key, buckets)) & (F.col("key") == F.lit(key)))


def lookup_many(spark: SparkSession, root: str, keys: DataFrame) -> DataFrame:
    """Rows of the keys in ``keys``; only the buckets holding requested keys
    are read.  The list of those buckets is bounded by the bucket count, so
    it is computed first and applied as a partition filter."""
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no published version under {root}")
    buckets = buckets_of_version(path)
    table = spark.read.option("basePath", path).parquet(path)
    wanted = keys.select("key").distinct().withColumn("bucket", bucket_of("key", buckets))
    needed = [r.bucket for r in wanted.select("bucket").distinct().collect()]
    pruned = table.where(F.col("bucket").isin(needed))
    return pruned.join(broadcast_if_small(wanted), ["bucket", "key"], "left_semi")


def folded_sessions(spark: SparkSession, root: str, path: str | None) -> DataFrame:
    """Ids of the sessions whose counts the version at ``path`` holds."""
    folder = f"{root}/{FOLDED}/{path.rsplit('/', 1)[1]}" if path else None
    if folder is None or not path_exists(spark, folder):
        return spark.createDataFrame([], "session_id string")
    return spark.read.schema("session_id string").parquet(folder)


def merge_sessions(spark: SparkSession, root: str, rows: DataFrame, buckets: int | None = None) -> str:
    """Add the counts of finished sessions (session_id, key, sentiment, n) to
    the store as a new version; return its path.

    Counts of the same (key, sentiment) add up, new classes are inserted and
    untouched ones kept; the previous version stays readable.  A session that
    the store already holds adds nothing.
    """
    rows = rows.withColumn("session_id", F.col("session_id").cast("string"))
    for _ in range(MERGE_ATTEMPTS):
        number, path = newest(spark, root)
        held = folded_sessions(spark, root, path)
        new = rows.join(held, "session_id", "left_anti")
        stored = [read_current(spark, root, path).select("key", "sentiment", "n")] if path else []
        sessions = held.unionByName(new.select("session_id").distinct())
        try:
            return publish(spark, merge_tallies(*stored, new), root, buckets, sessions, number + 1)
        except VersionConflict:
            continue
    raise VersionConflict(f"{root} changed during each of {MERGE_ATTEMPTS} merges")


def merge_into(spark: SparkSession, root: str, rows: DataFrame, buckets: int | None = None) -> str:
    """Add ``rows`` (key, sentiment, n) to the store as a session of their own."""
    return merge_sessions(spark, root, rows.withColumn("session_id", F.lit(uuid.uuid4().hex)), buckets)
