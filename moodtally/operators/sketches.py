"""Bounded-memory summaries of the feed.

Distinct authors use Spark's HyperLogLog sketches (``hll_sketch_agg``), which
merge across partitions, batches and stored sketches.  Length quantiles use
``percentile_approx`` (a mergeable quantile summary).  The top terms of a table
are counted exactly with a shuffle by term and map-side combining, which is both
bounded per task and exact.  Those of an endless stream are counted by Spark's
frequent-item sketches (``approx_top_k_accumulate``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# log2 of the number of HLL buckets: relative standard error ~0.4%, so a 5%
# bound is more than ten standard errors away.
HLL_LG_K = 16

# Items that a frequent-item sketch can track.  Its table has a third more places,
# and a count is off by at most 3.5 / places of all items: here by 0.0007 %.
TRACKED_ITEMS = 393_216


def distinct_sketch(df: DataFrame, group_cols: list[str], value_col: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """A mergeable HLL sketch of ``value_col`` per group (column ``sketch``)."""
    return df.groupBy(*group_cols).agg(F.hll_sketch_agg(F.col(value_col), lg_k).alias("sketch"))


def merge_sketches(sketches: DataFrame, group_cols: list[str]) -> DataFrame:
    """Union sketches of the same groups (e.g. from several batches)."""
    return sketches.groupBy(*group_cols).agg(F.hll_union_agg("sketch").alias("sketch"))


def sketch_estimate(sketches: DataFrame, group_cols: list[str], out: str) -> DataFrame:
    """Estimated distinct count per group, rounded to a whole number."""
    return sketches.select(
        *group_cols, F.round(F.hll_sketch_estimate("sketch")).cast("double").alias(out)
    )


def length_quantiles(
    df: DataFrame,
    group_col: str,
    length_col: str,
    quantiles=(0.5, 0.9, 0.99),
    accuracy: int = 10000,
) -> DataFrame:
    """Exact count and approximate quantiles of ``length_col`` per group.

    ``percentile_approx`` keeps a summary of bounded size per group and
    partition; with ``accuracy`` a the rank error is at most n / a.
    """
    q = F.percentile_approx(F.col(length_col), list(quantiles), accuracy)
    return df.groupBy(group_col).agg(F.count(F.lit(1)).alias("n_posts"), q.alias("q"))


def top_terms(tokens: DataFrame, term_col: str = "term", k: int = 20, count=None) -> DataFrame:
    """The ``k`` most frequent terms with counts, rank 1..k (ties by term).

    ``count`` is the aggregate to rank by, by default the number of rows.
    """
    counts = tokens.groupBy(term_col).agg((F.count(F.lit(1)) if count is None else count).alias("n_est"))
    top = counts.where("n_est > 0").orderBy(F.desc("n_est"), F.asc(term_col)).limit(k)
    order = Window.orderBy(F.desc("n_est"), F.asc(term_col))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        F.col(term_col).alias("term"),
        F.col("n_est").cast("bigint").alias("n_est"),
    )


def count_frequent(items: DataFrame, item_col: str, parts: int = 4, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """``part, state, total``: frequent-item sketches of ``item_col``, for a table or a stream.

    Each item is counted in one of ``parts`` sketches, which different tasks merge.
    """
    part = F.pmod(F.xxhash64(item_col), F.lit(parts)).alias("part")
    state = F.call_function("approx_top_k_accumulate", F.col(item_col), F.lit(tracked))
    return items.groupBy(part).agg(state.alias("state"), F.count("*").alias("total"))


def merge_frequent(sketches: DataFrame, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """The sketches of several tables or streams as those of all their items."""
    state = F.call_function("approx_top_k_combine", F.col("state"), F.lit(tracked))
    return sketches.groupBy("part").agg(state.alias("state"), F.sum("total").alias("total"))


def frequent_items(sketches: DataFrame, share: float, out: str = "term") -> DataFrame:
    """``out, n_est``: the items that make up at least ``share`` of all.

    None of them is missing; an item may be a little rarer, by the error of a count.
    """
    # Twice the number of items that can have the share leaves room for counts that are too high.
    found = F.call_function("approx_top_k_estimate", F.col("state"), F.lit(int(2 / share)))
    shares = sketches.withColumn("all_items", F.sum("total").over(Window.partitionBy()))  # over the few sketches
    items = shares.select("all_items", F.explode(found).alias("i"))
    return items.where(F.col("i.count") >= F.lit(share) * F.col("all_items")).select(F.col("i.item").alias(out), F.col("i.count").alias("n_est"))
