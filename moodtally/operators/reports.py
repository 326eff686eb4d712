"""Review reports over scored rows: per-class top lists and class filters.

Top lists use ``row_number`` over a window partitioned by predicted class with
a rank filter; Spark plans this as a ``WindowGroupLimit`` before the shuffle,
so each partition sends at most ``k`` rows per class and a dominant class
never gathers its whole population in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtally.functions.text import code_point_prefix


def top_confident_per_class(
    scored: DataFrame,
    k: int = 10,
    width: int = 30,
    id_col: str = "tweet_id",
    class_col: str = "predicted_sentiment",
) -> DataFrame:
    """The ``k`` most confident rows of each predicted class.

    Ordered by confidence rounded to 6 decimals (descending), then id and
    true label ascending.  Text is cut to ``width`` code points.
    """
    order = Window.partitionBy(class_col).orderBy(
        F.desc(F.round("confidence", 6)), F.asc(id_col), F.asc("sentiment")
    )
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(
        class_col,
        F.col("rank").cast("int").alias("rank"),
        id_col,
        "sentiment",
        code_point_prefix("content", width).alias("content"),
        "confidence",
    )


def top_per_class_vector_order(
    scored: DataFrame,
    k: int = 10,
    width: int = 30,
    id_col: str = "tweet_id",
    class_col: str = "predicted_sentiment",
) -> DataFrame:
    """Rows of each predicted class ordered by the whole probability vector.

    Vectors (rounded to 6 decimals) compare element by element from label 0,
    largest first, so in effect every class is ranked by the probability of
    label 0.  Remaining ties go by id, then true label.  Needs the
    ``probabilities`` array column.
    """
    rounded = F.transform(F.col("probabilities"), lambda p: F.round(p, 6))
    order = Window.partitionBy(class_col).orderBy(F.desc(rounded), F.asc(id_col), F.asc("sentiment"))
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(
        class_col,
        F.col("rank").cast("int").alias("rank"),
        id_col,
        "sentiment",
        code_point_prefix("content", width).alias("content"),
        "confidence",
        F.element_at("probabilities", 1).alias("p0"),
    )


def predictions_for_class(
    scored: DataFrame,
    labels: list[str],
    class_index: int = 0,
    id_col: str = "tweet_id",
) -> DataFrame:
    """All rows predicted as ``class_index``, with the true label's index
    (null when the model never saw that label)."""
    position = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("sentiment"))
    true_index = F.when(position > 0, (position - 1).cast("int"))
    return scored.where(F.col("prediction") == class_index).select(
        id_col,
        "content",
        "sentiment",
        "predicted_sentiment",
        "confidence",
        true_index.alias("label_index"),
        F.col("prediction").cast("int").alias("prediction"),
    )


def prediction_counts(scored: DataFrame, via_sql: bool = False) -> DataFrame:
    """Rows per predicted class; classes without rows are absent.

    ``via_sql`` states the same count as SQL over a temporary view, for jobs
    that keep their summaries as SQL text.
    """
    if not via_sql:
        return scored.groupBy("predicted_sentiment").agg(F.count("predicted_sentiment").alias("n"))
    view = f"scored_{abs(hash(id(scored)))}"
    scored.createOrReplaceTempView(view)
    return scored.sparkSession.sql(
        f"SELECT predicted_sentiment, count(predicted_sentiment) AS n FROM {view} GROUP BY predicted_sentiment"
    )
