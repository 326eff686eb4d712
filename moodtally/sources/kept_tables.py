"""Tables of authors and of subscriptions, kept up to date by upserts.

Each upsert publishes a new version (see ``versions``).  The order in which
batches come, and how rows fall into them, makes no difference.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtally.operators import authors as A
from moodtally.operators import posts as P
from moodtally.sources import versions


def upsert_subscriptions(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """Merge ``requests`` into the table of current queries; returns the table."""

    def write(path: str, current: str | None) -> None:
        P.latest_subscriptions(requests, spark.read.parquet(current) if current else None).write.parquet(path)

    return spark.read.parquet(versions.replace(spark, root, write))


def upsert_authors(spark: SparkSession, root: str, statuses: DataFrame) -> DataFrame:
    """Merge ``statuses`` into the author table; returns the table.

    ``posts/batch=<id>`` keeps the ids of the statuses that each batch added,
    and a version lists the batches that it holds, so a status that is
    delivered again in a later batch doesn't count again.
    """
    batch = uuid.uuid4().hex
    post = ["user_id", "status_id"]
    posts = statuses.select(F.col("user.id").alias("user_id"), "status_id").distinct()
    posts.write.parquet(f"{root}/posts/batch={batch}")
    new = spark.read.parquet(f"{root}/posts/batch={batch}")
    schema = "user_id bigint, status_id bigint, batch string"

    def write(path: str, current: str | None) -> None:
        rows, batches, counted = A.directory_rows(statuses), spark.createDataFrame([(batch,)], "batch string"), new
        if current:
            held = spark.read.parquet(f"{current}/batches")
            known = spark.read.schema(schema).parquet(f"{root}/posts").join(held, "batch", "left_semi")
            counted = new.alias("new").join(known.alias("known"), [F.col(f"new.{c}").eqNullSafe(F.col(f"known.{c}")) for c in post], "left_anti")
            batches = batches.unionByName(held)
        rows = A.with_post_counts(rows, counted)
        if current:
            rows = A.merge_directories(spark.read.parquet(f"{current}/authors"), rows)
        batches.coalesce(1).write.parquet(f"{path}/batches")
        rows.write.parquet(f"{path}/authors")

    return spark.read.parquet(f"{versions.replace(spark, root, write)}/authors")
