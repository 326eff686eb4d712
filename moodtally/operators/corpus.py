"""Cleaning, auditing and splitting the labelled emotion corpus.

Every operator is a DataFrame-to-DataFrame function.  Cleaning keeps rows
whose label is exactly on an allow-list and whose values are present; the
quarantine operator returns exactly the rows cleaning rejects, with a reason,
so the two together always equal the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtally.functions.hashing import split_bucket, split_name
from moodtally.functions.text import code_point_prefix

# The 13 training labels the cleaning step accepts, compared exactly.  The
# list spells one label "enthusiam"; the correct spelling is not on it.
ALLOWED_LABELS = (
    "empty",
    "sadness",
    "enthusiam",
    "worry",
    "surprise",
    "love",
    "hate",
    "anger",
    "neutral",
    "relief",
    "boredom",
    "fun",
    "happiness",
)

# Columns that must all be present in a training row (the id is not counted).
REQUIRED_COLUMNS = ("sentiment", "author", "content")


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns; names the frame lacks are ignored."""
    return df.drop(*names)


def keep_labels(
    df: DataFrame, label_col: str = "sentiment", labels: Sequence[str] = ALLOWED_LABELS
) -> DataFrame:
    """Keep rows whose label equals one of ``labels`` exactly (null fails)."""
    return df.where(F.col(label_col).isin(list(labels)))


def drop_incomplete(
    df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS, thresh: int | None = None
) -> DataFrame:
    """Keep rows with at least ``thresh`` non-null values among ``columns``.

    The default threshold is all of them.  An empty string counts as present.
    """
    return df.na.drop(thresh=thresh or len(columns), subset=list(columns))


def clean_corpus(
    df: DataFrame,
    labels: Sequence[str] = ALLOWED_LABELS,
    label_col: str = "sentiment",
    required: Sequence[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Rows usable for training: allow-listed label and all required values."""
    return drop_incomplete(keep_labels(df, label_col, labels), required)


def rejection_reason(
    labels: Sequence[str] = ALLOWED_LABELS,
    label_col: str = "sentiment",
    required: Sequence[str] = REQUIRED_COLUMNS,
):
    """Column: 'label', 'incomplete', or null for rows cleaning keeps."""
    label_ok = F.coalesce(F.col(label_col).isin(list(labels)), F.lit(False))
    complete = F.lit(True)
    for c in required:
        complete = complete & F.col(c).isNotNull()
    return (
        F.when(~label_ok, F.lit("label"))
        .when(~complete, F.lit("incomplete"))
        .otherwise(F.lit(None).cast("string"))
    )


def quarantine(
    df: DataFrame,
    labels: Sequence[str] = ALLOWED_LABELS,
    label_col: str = "sentiment",
    required: Sequence[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Rows that ``clean_corpus`` rejects, unchanged, plus a ``reason`` column."""
    return df.withColumn("reason", rejection_reason(labels, label_col, required)).where(
        F.col("reason").isNotNull()
    )


def label_audit(
    df: DataFrame, labels: Sequence[str] = ALLOWED_LABELS, label_col: str = "sentiment"
) -> DataFrame:
    """Every raw label value with its row count, whether it is allowed, and
    the allowed label it most likely means (after trimming and lower-casing).
    """
    allowed = F.coalesce(F.col(label_col).isin(list(labels)), F.lit(False))
    normal = F.lower(F.regexp_replace(F.col(label_col), r"^[ \t\r\n]+|[ \t\r\n]+$", ""))
    near = F.when(
        F.col(label_col).isNotNull() & ~allowed & normal.isin(list(labels)), normal
    )
    return (
        df.groupBy(label_col)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.col(label_col),
            "n",
            allowed.alias("allowed"),
            near.cast("string").alias("near_label"),
        )
    )


def class_distribution(df: DataFrame, label_col: str = "sentiment") -> DataFrame:
    """Rows per label, largest first, with a 1-based rank (ties by label).

    The ranking window runs over the aggregated labels only, whose number is
    bounded by the allow-list.
    """
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.desc("n"), F.asc(label_col))
    return counts.withColumn("rank", F.row_number().over(order))


def assign_split(
    df: DataFrame, id_col: str = "tweet_id", seed: int = 100, train_percent: int = 80
) -> DataFrame:
    """Add ``bucket`` (0..99 from a seeded hash of the id) and ``split``."""
    bucket = split_bucket(id_col, seed)
    return df.withColumn("bucket", bucket).withColumn(
        "split", split_name(F.col("bucket"), train_percent)
    )


def split_sizes(split_df: DataFrame) -> DataFrame:
    """Exactly two rows, 'train' and 'test', with their row counts (0 if none)."""
    totals = split_df.agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("train"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test"),
    )
    return totals.select(
        F.inline(
            F.array(
                F.struct(F.lit("train").alias("split"), F.col("train").alias("n")),
                F.struct(F.lit("test").alias("split"), F.col("test").alias("n")),
            )
        )
    )


def split_class_balance(split_df: DataFrame, label_col: str = "sentiment") -> DataFrame:
    """Per split and label: rows, share of the split, and share of the corpus.

    Windows run over the aggregated (split, label) rows only.
    """
    counts = split_df.groupBy("split", label_col).agg(F.count(F.lit(1)).alias("n"))
    per_split = Window.partitionBy("split")
    per_label = Window.partitionBy(label_col)
    everything = Window.partitionBy()
    return counts.select(
        "split",
        label_col,
        "n",
        (F.col("n") / F.sum("n").over(per_split)).alias("share"),
        (F.sum("n").over(per_label) / F.sum("n").over(everything)).alias("corpus_share"),
    )


def preview(
    df: DataFrame,
    order_by: Sequence[str] = ("tweet_id", "sentiment", "author", "content"),
    n: int = 5,
    width: int = 30,
    cut: Sequence[str] = ("author", "content"),
) -> DataFrame:
    """First ``n`` rows in a fixed order, with long text cut to ``width`` code points.

    Planned as a top-n (TakeOrderedAndProject): each partition keeps ``n`` rows.
    """
    top = df.orderBy(*[F.asc(c) for c in order_by]).limit(n)
    return top.select(
        *[code_point_prefix(c, width).alias(c) if c in cut else F.col(c) for c in df.columns]
    )


def duplicate_ids(df: DataFrame, id_col: str = "tweet_id", label_col: str = "sentiment") -> DataFrame:
    """Ids occurring more than once, with their row count, number of distinct
    non-null labels, and whether all copies are equal (nulls equal nulls)."""
    whole = F.struct(*[F.col(c) for c in df.columns])
    return (
        df.groupBy(id_col)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct(label_col).alias("n_labels"),
            F.min(whole).alias("lo"),
            F.max(whole).alias("hi"),
        )
        .where(F.col("n_rows") > 1)
        .select(
            id_col,
            "n_rows",
            "n_labels",
            F.col("lo").eqNullSafe(F.col("hi")).alias("identical"),
        )
    )
