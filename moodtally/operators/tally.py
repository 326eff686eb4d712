"""Per-key class tallies: parsing stored counts, merging sessions, JSON views.

A tally is a table ``(key, sentiment, n)``.  Merging is a union followed by a
sum per (key, sentiment), which is associative and commutative, so sessions
can be folded in any order.  Aggregations are partial before the shuffle, so
a key holding a third of all rows still sends one row per class per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?[0-9]+$"


def parse_count(text) -> F.Column:
    """A stored count as bigint: base-10 digits after trimming white space.

    Anything else (fractions, words, values beyond bigint) gives null.
    """
    col = F.col(text) if isinstance(text, str) else text
    trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(_INTEGER), trimmed.try_cast("bigint"))


def stored_tallies(store: DataFrame) -> DataFrame:
    """Stored rows with their parsed count ``n`` (null when unparsable)."""
    return store.select("key", "sentiment", parse_count("stored_count").alias("n"))


def store_totals(store: DataFrame) -> DataFrame:
    """Per stored key: rows, sum of parsed counts, and rows that failed to parse."""
    parsed = stored_tallies(store)
    return parsed.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_classes"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total"),
        F.count(F.when(F.col("n").isNull(), 1)).alias("n_bad"),
    )


def stale_keys(store: DataFrame, requested_keys: DataFrame) -> DataFrame:
    """Stored keys that no subscription requests, with row count and total."""
    from moodtally.operators.joins import broadcast_if_small

    keys = broadcast_if_small(requested_keys.select("key").distinct())
    totals = store_totals(store.join(keys, "key", "left_anti"))
    return totals.select("key", "n_classes", "total")


def without_replays(batches: DataFrame) -> DataFrame:
    """Batch counts, each once: a batch that ran again left the same rows again."""
    once = batches.groupBy("session_id", "batch_id", "key", "sentiment").agg(F.max("n").alias("n"))
    return once.select("session_id", "key", "sentiment", "n")


def merge_tallies(*tallies: DataFrame) -> DataFrame:
    """Add tallies ``(key, sentiment, n)``; a missing side counts as 0."""
    rows = tallies[0].select("key", "sentiment", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    for other in tallies[1:]:
        rows = rows.unionByName(
            other.select("key", "sentiment", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
        )
    return rows.groupBy("key", "sentiment").agg(F.sum("n").cast("bigint").alias("n"))


def tally_json(tally: DataFrame, requested_keys: DataFrame) -> DataFrame:
    """One compact JSON object per requested key: class name -> count string.

    Members are sorted by name; a key with no tally gives ``{}``.  Each key's
    member list is bounded by its number of classes.
    """
    members = tally.groupBy("key").agg(
        F.array_sort(
            F.collect_list(F.struct(F.col("sentiment"), F.col("n").cast("string")))
        ).alias("members")
    )
    keys = requested_keys.select("key").distinct()
    joined = keys.join(members, "key", "left")
    text = F.when(
        F.col("members").isNull() | (F.size("members") == 0), F.lit("{}")
    ).otherwise(F.to_json(F.map_from_entries("members")))
    return joined.select("key", text.alias("tally"))


def class_shares(tally: DataFrame, class_col: str = "predicted_sentiment") -> DataFrame:
    """Each class's share of its key's tally and its rank within the key.

    The window runs over the aggregated tally (one row per key and class).
    """
    per_key = Window.partitionBy("key")
    order = Window.partitionBy("key").orderBy(F.desc("n"), F.asc(class_col))
    return tally.select(
        "key",
        class_col,
        "n",
        (F.col("n") / F.sum("n").over(per_key)).alias("share"),
        F.row_number().over(order).cast("int").alias("rank"),
    )
