"""Bag-of-words features: vocabulary, label index and sparse term counts.

The vocabulary is computed with one aggregation: each row contributes one
record per token occurrence and one per distinct token, so total and document
counts come out of a single shuffle by term with map-side combining.  Unlike
``CountVectorizer.fit`` the order is fixed (count descending, then term), so
the same corpus gives the same vocabulary on any cluster size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def term_stats(df: DataFrame, words_col: str = "words", group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Per term (and ``group_cols``): ``total_count`` occurrences and
    ``doc_count`` rows holding it."""
    words = F.col(words_col)
    occurrences = F.transform(
        words,
        lambda w: F.struct(w.alias("term"), F.lit(1).alias("occ"), F.lit(0).alias("doc")),
    )
    documents = F.transform(
        F.array_distinct(words),
        lambda w: F.struct(w.alias("term"), F.lit(0).alias("occ"), F.lit(1).alias("doc")),
    )
    records = df.select(*group_cols, F.explode(F.concat(occurrences, documents)).alias("r"))
    return records.groupBy(*group_cols, F.col("r.term").alias("term")).agg(
        F.sum("r.occ").cast("bigint").alias("total_count"),
        F.sum("r.doc").cast("bigint").alias("doc_count"),
    )


def fit_vocabulary(
    df: DataFrame, words_col: str = "words", size: int = 10000, min_df: int = 5
) -> DataFrame:
    """The ``size`` most frequent terms among those in at least ``min_df`` rows.

    Ranked by total count descending, then term ascending (code-point order).
    """
    return number_terms(term_stats(df, words_col), size, min_df)


def number_terms(stats: DataFrame, size: int = 10000, min_df: int = 5) -> DataFrame:
    """The vocabulary chosen from the counts of ``term_stats``.

    The top-``size`` selection is a bounded top-n, so the numbering window
    that follows sees at most ``size`` rows.
    """
    stats = stats.where(F.col("doc_count") >= min_df)
    top = stats.orderBy(F.desc("total_count"), F.asc("term")).limit(size)
    order = Window.orderBy(F.desc("total_count"), F.asc("term"))
    return top.select(
        "term",
        (F.row_number().over(order) - 1).cast("int").alias("term_index"),
        "total_count",
        "doc_count",
    )


def index_labels(df: DataFrame, label_col: str = "sentiment") -> DataFrame:
    """Number the labels from 0, most frequent first, ties alphabetically."""
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.desc("n"), F.asc(label_col))
    return counts.select(
        label_col,
        (F.row_number().over(order) - 1).cast("int").alias("label_index"),
        "n",
    )


def bag_of_words(
    df: DataFrame,
    vocabulary: DataFrame,
    keys: list[str],
    words_col: str = "words",
) -> DataFrame:
    """One row per (input row, known term) with the term's raw count.

    Each row's terms are counted within the row, so nothing is shuffled.
    """
    terms = df.select(*keys, words_col, F.explode(F.array_distinct(words_col)).alias("term"))
    # The vocabulary is a fit_vocabulary result: at most ``size`` rows.
    known = terms.join(F.broadcast(vocabulary.select("term", "term_index")), "term")
    others = F.array_remove(words_col, F.col("term"))
    return known.select(*keys, "term_index", (F.size(words_col) - F.size(others)).cast("bigint").alias("n"))
