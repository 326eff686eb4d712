"""Author directory: one row per user id, kept by mergeable upserts.

The directory keeps, per author, the latest non-null screen name with the
(created_at, status_id) it came from, the first and last posting times and
the number of posts.  Two directories built from disjoint sets of statuses
merge with min/max/sum and a max-by on the name stamp, so upserts can be
applied in any batch order or grouping.  ``with_post_counts`` leaves out the
posts that an earlier batch has counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIRECTORY_COLUMNS = ["user_id", "screen_name", "name_at", "first_seen", "last_seen", "n_posts"]


def directory_rows(statuses: DataFrame) -> DataFrame:
    """Per-author directory of a set of statuses (re-deliveries allowed).

    ``n_posts`` counts distinct status ids, planned as an aggregation by
    (author, status) first, so a dominant author is spread over tasks.
    """
    name = F.col("user.screen_name")
    stamp = F.when(name.isNotNull(), F.struct(F.col("created_at"), F.col("status_id")))
    return statuses.groupBy(F.col("user.id").alias("user_id")).agg(
        F.max_by(name, stamp).alias("screen_name"),
        F.max(stamp).alias("name_at"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
        F.countDistinct("status_id").alias("n_posts"),
    )


def with_post_counts(directory: DataFrame, posts: DataFrame) -> DataFrame:
    """``directory`` with the number of each author's rows in ``posts`` (user_id, status_id)."""
    zero = directory.withColumn("n_posts", F.lit(0).cast("bigint"))
    counts = posts.groupBy("user_id").agg(F.count("status_id").alias("n_posts"))
    return merge_directories(zero, counts)


def merge_directories(*dirs: DataFrame) -> DataFrame:
    """Upsert directories built from disjoint status sets into one."""
    rows = dirs[0].select(*DIRECTORY_COLUMNS)
    for other in dirs[1:]:
        rows = rows.unionByName(other, allowMissingColumns=True)
    return rows.groupBy("user_id").agg(
        F.max_by("screen_name", "name_at").alias("screen_name"),
        F.max("name_at").alias("name_at"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_posts").cast("bigint").alias("n_posts"),
    )


def top_authors(directory: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` authors with the most posts (ties by user id), rank 1..k."""
    from pyspark.sql import Window

    top = directory.orderBy(F.desc("n_posts"), F.asc("user_id")).limit(k)
    order = Window.orderBy(F.desc("n_posts"), F.asc("user_id"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "user_id",
        "screen_name",
        "n_posts",
    )
