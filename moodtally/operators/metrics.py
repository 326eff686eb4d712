"""Quality of a scored test split, computed from class-name pairs.

All metrics start from one aggregation, the confusion counts per (true name,
predicted name), whose size is bounded by the number of classes squared.
Names are compared, not indexes, so a test label the model never saw counts
as an error instead of failing the job.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_matrix(
    scored: DataFrame, true_col: str = "sentiment", pred_col: str = "predicted_sentiment"
) -> DataFrame:
    """Rows per (true, predicted) pair that occurs."""
    return scored.groupBy(
        F.col(true_col).alias("sentiment"), F.col(pred_col).alias("predicted_sentiment")
    ).agg(F.count(F.lit(1)).alias("n"))


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def per_class_metrics(
    scored: DataFrame, true_col: str = "sentiment", pred_col: str = "predicted_sentiment"
) -> DataFrame:
    """Support, predictions, precision, recall and F1 per class name.

    One row per name that is a true or a predicted label of some row.
    """
    pairs = confusion_matrix(scored, true_col, pred_col)
    per_name = pairs.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("sentiment").alias("name"),
                    F.col("n").alias("support"),
                    F.lit(0).cast("bigint").alias("n_predicted"),
                    F.when(F.col("sentiment") == F.col("predicted_sentiment"), F.col("n"))
                    .otherwise(F.lit(0))
                    .cast("bigint")
                    .alias("correct"),
                ),
                F.struct(
                    F.col("predicted_sentiment").alias("name"),
                    F.lit(0).cast("bigint").alias("support"),
                    F.col("n").alias("n_predicted"),
                    F.lit(0).cast("bigint").alias("correct"),
                ),
            )
        ).alias("r")
    )
    sums = per_name.groupBy(F.col("r.name").alias("sentiment")).agg(
        F.sum("r.support").alias("support"),
        F.sum("r.n_predicted").alias("n_predicted"),
        F.sum("r.correct").alias("correct"),
    )
    precision = _ratio(F.col("correct"), F.col("n_predicted"))
    recall = _ratio(F.col("correct"), F.col("support"))
    with_pr = sums.select(
        "sentiment",
        F.col("support").cast("bigint").alias("support"),
        F.col("n_predicted").cast("bigint").alias("n_predicted"),
        precision.alias("precision"),
        recall.alias("recall"),
    )
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(F.lit(0.0))
    return with_pr.withColumn("f1", f1)


def weighted_f1(
    scored: DataFrame, true_col: str = "sentiment", pred_col: str = "predicted_sentiment"
) -> DataFrame:
    """One row: ``n_test`` and the support-weighted mean F1 (null when empty)."""
    metrics = per_class_metrics(scored, true_col, pred_col)
    return metrics.agg(
        F.coalesce(F.sum("support"), F.lit(0)).cast("bigint").alias("n_test"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("weighted_f1"),
    )


RESAMPLES = 20_000


def _weighted_f1(n: np.ndarray, true: np.ndarray, predicted: np.ndarray, classes: int) -> np.ndarray:
    """``weighted_f1`` of every row of ``n``, which counts the pairs of ``true`` and ``predicted``."""
    total = lambda keys, counts: counts @ (keys[:, None] == np.arange(classes))
    support, said = total(true, n), total(predicted, n)
    correct = total(true, n * (true == predicted))
    # The harmonic mean of precision and recall is 2 * correct / (support + said).
    f1 = 2 * correct / np.maximum(support + said, 1)
    return (f1 * support).sum(axis=1) / n.sum(axis=1)


def f1_gain(
    scored: DataFrame,
    before: str = "before",
    after: str = "after",
    true_col: str = "sentiment",
    confidence: float = 0.95,
    resamples: int = RESAMPLES,
) -> tuple[int, float | None, float | None, float | None, float | None]:
    """How much better the prediction ``after`` is than ``before``, and how sure that is.

    Returns the number of rows, both weighted F1, and the bounds that hold the
    gain of ``confidence`` of all resamples of the rows (bootstrap; None
    without rows).  Rows of equal labels are alike, so a resample is a draw from
    their counts, and its cost doesn't grow with the rows.
    """
    # At most the number of classes cubed.
    groups = scored.groupBy(true_col, before, after).agg(F.count("*").alias("n")).orderBy(true_col, before, after).collect()
    if not groups:
        return 0, None, None, None, None
    names = {name: i for i, name in enumerate(sorted({name for g in groups for name in g[:3]}))}
    true, old, new = (np.array([names[g[i]] for g in groups]) for i in range(3))
    n = np.array([g.n for g in groups])
    f1 = lambda counts, predicted: _weighted_f1(counts, true, predicted, len(names))
    random, gains = np.random.default_rng(0), []
    for start in range(0, resamples, 1000):
        drawn = random.multinomial(n.sum(), n / n.sum(), size=min(1000, resamples - start))
        gains.append(f1(drawn, new) - f1(drawn, old))
    low, high = np.quantile(np.concatenate(gains), [(1 - confidence) / 2, (1 + confidence) / 2])
    return int(n.sum()), float(f1(n[None], old)[0]), float(f1(n[None], new)[0]), float(low), float(high)
