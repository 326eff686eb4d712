"""A tally store that keeps its history: a version for each session folded in.

Folding writes only the rows of new sessions, whatever the size of the store.
Readers add them to a base table when they read.  Layout under ``root``::

    base/b-<id>/, base/_published/<version>   all counts as of that version
    v-<last version>-<id>/counts, .../sessions   what one fold added
    _published/<number>                       names the folder of that fold

A fold is written completely before it is published, and each number can be
published only once: of two folds at a time, the later one starts again behind
the other.  So readers see whole versions only, and can read any of them.  A
session that the store holds adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodtally.operators.tally import merge_tallies
from moodtally.sources import versions
from moodtally.sources.versions import MERGE_ATTEMPTS, VersionConflict

COUNTS = "version bigint, session_id bigint, key string, sentiment string, n bigint"
SESSIONS = "version bigint, session_id bigint"


def _last_version(path: str | None) -> int:
    return int(path.rsplit("/", 1)[1].split("-")[1]) if path else 0


def _added(spark: SparkSession, root: str, name: str, schema: str, after: int = 0) -> DataFrame:
    """The table ``name`` of all folds with versions behind ``after``."""
    folders = [f"{path}/{name}" for _, path in versions.published(spark, root) if _last_version(path) > after]
    return (spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)).where(F.col("version") > after)


def write_base(spark: SparkSession, root: str, tally: DataFrame, version: int = 0) -> None:
    """Keep ``tally`` (``key, sentiment, n``; null counts are 0) as all counts as of ``version``."""
    folder = f"b-{uuid.uuid4().hex}"
    merge_tallies(tally).sortWithinPartitions("key").write.parquet(f"{root}/base/{folder}")
    versions.announce(spark, f"{root}/base", version, folder)


def fold(spark: SparkSession, root: str, sessions: DataFrame, counts: DataFrame) -> int:
    """Add each of ``sessions`` as a version, by ``ended_at``, then ``session_id``; returns the last version.

    ``counts`` has ``session_id, key, sentiment, n`` and may hold other sessions,
    too.  A session without counts makes a version as well.
    """
    for _ in range(MERGE_ATTEMPTS):
        number, newest = versions.newest(spark, root)
        last = _last_version(newest)
        new = sessions.select("session_id", "ended_at").join(_added(spark, root, "sessions", SESSIONS), "session_id", "left_anti")
        n = new.count()
        if not n:
            return last
        folder = f"v-{last + n}-{uuid.uuid4().hex}"
        # Only the ids and times of sessions that ended since the last fold are put in one order.
        version = (last + F.row_number().over(Window.orderBy("ended_at", "session_id"))).cast("bigint")
        new.select(version.alias("version"), "session_id").write.parquet(f"{root}/{folder}/sessions")
        new = spark.read.schema(SESSIONS).parquet(f"{root}/{folder}/sessions")
        added = counts.join(F.broadcast(new), "session_id").groupBy("version", "session_id", "key", "sentiment")
        added.agg(F.sum("n").cast("bigint").alias("n")).sortWithinPartitions("key").write.parquet(f"{root}/{folder}/counts")
        try:
            versions.announce(spark, root, number + 1, folder)
        except VersionConflict:
            continue
        return last + n
    raise VersionConflict(f"{root} changed during each of {MERGE_ATTEMPTS} folds")


def _base(spark: SparkSession, root: str, version: int | None) -> tuple[int, DataFrame]:
    """The newest base that isn't newer than ``version``, and the version that it holds."""
    number, path = max(b for b in versions.published(spark, f"{root}/base") if version is None or b[0] <= version)
    return number, spark.read.parquet(path)


def read(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """``key, sentiment, n`` as of ``version``, by default the last one."""
    number, base = _base(spark, root, version)
    added = _added(spark, root, "counts", COUNTS, number)
    return merge_tallies(base, added if version is None else added.where(F.col("version") <= version))


def compact(spark: SparkSession, root: str) -> None:
    """Write a base of the last version, so that readers have less to add up; all versions stay readable."""
    last = _last_version(versions.newest(spark, root)[1])
    if last > _base(spark, root, None)[0]:
        write_base(spark, root, read(spark, root, last), last)


def changes(spark: SparkSession, root: str) -> DataFrame:
    """``version, session_id, key, sentiment, n_added, n``: what each version added, and the total after it."""
    base = _base(spark, root, 0)[1].withColumnRenamed("n", "stored")
    so_far = F.sum("n_added").over(Window.partitionBy("key", "sentiment").orderBy("version"))
    added = _added(spark, root, "counts", COUNTS).withColumnRenamed("n", "n_added").join(base, ["key", "sentiment"], "left")
    total = (so_far + F.coalesce("stored", F.lit(0))).alias("n")
    return added.select("version", "session_id", "key", "sentiment", "n_added", total)
