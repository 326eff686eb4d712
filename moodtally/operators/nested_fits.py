"""Naive Bayes fitted for many nested training sets at once.

Retraining "day by day" fits one model per round, where round r trains on
every row whose ``first_round`` is at most r.  Instead of refitting round by
round, all models are computed together from per-slice sufficient statistics:

1. term, label and (label, term) counts per slice (rows sharing a
   ``first_round``), one aggregation each;
2. each slice's counts are added into every round that contains it
   (``explode(sequence(first_round, last_round))`` on the small aggregated
   rows, never on the training rows);
3. per round: vocabulary (document threshold, then the ``size`` most frequent
   terms, ranked with a window group limit), label numbering, smoothed priors
   and likelihoods, exactly as a single fit computes them;
4. the fixed test rows are scored for every round with one join of their
   term counts against all rounds' likelihoods.

Terms that cannot reach the document threshold even in the last (largest)
round are dropped before the expansion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtally.operators.features import term_stats


def _to_rounds(df: DataFrame, last_round: int, keys: list[str], values: list[str]) -> DataFrame:
    """Add each slice's values into every round from its ``first_round`` on."""
    rounds = F.explode(F.sequence(F.col("first_round"), F.lit(last_round))).alias("round")
    expanded = df.select(rounds, *keys, *values)
    return expanded.groupBy("round", *keys).agg(*[F.sum(v).cast("bigint").alias(v) for v in values])


def fit_rounds(
    train: DataFrame,
    last_round: int,
    size: int = 10000,
    min_df: int = 5,
    smoothing: float = 1.0,
    words_col: str = "words",
):
    """Per-round vocabulary, labels with priors, and likelihoods.

    ``train`` has ``first_round``, ``sentiment`` and the token array.
    Returns (vocabulary, labels, likelihoods) DataFrames keyed by ``round``.
    """
    stats = term_stats(train, words_col, ("first_round",))
    reachable = stats.groupBy("term").agg(F.sum("doc_count").alias("d")).where(F.col("d") >= min_df)
    stats = stats.join(reachable.select("term"), "term", "left_semi")
    per_round = _to_rounds(stats, last_round, ["term"], ["total_count", "doc_count"])
    rank = Window.partitionBy("round").orderBy(F.desc("total_count"), F.asc("term"))
    vocabulary = (
        per_round.where(F.col("doc_count") >= min_df)
        .withColumn("pos", F.row_number().over(rank))
        .where(F.col("pos") <= size)
        .select("round", "term", (F.col("pos") - 1).cast("int").alias("term_index"))
    )

    label_counts = train.groupBy("first_round", "sentiment").agg(F.count(F.lit(1)).alias("n"))
    per_round_labels = _to_rounds(label_counts, last_round, ["sentiment"], ["n"])
    order = Window.partitionBy("round").orderBy(F.desc("n"), F.asc("sentiment"))
    whole = Window.partitionBy("round")
    labels = per_round_labels.select(
        "round",
        "sentiment",
        "n",
        (F.row_number().over(order) - 1).cast("int").alias("label_index"),
        F.log(
            (F.col("n") + smoothing)
            / (F.sum("n").over(whole) + F.count(F.lit(1)).over(whole) * smoothing)
        ).alias("log_prior"),
    )

    occurrences = (
        train.select("first_round", "sentiment", F.explode(words_col).alias("term"))
        .join(reachable.select("term"), "term", "left_semi")
        .groupBy("first_round", "sentiment", "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = _to_rounds(occurrences, last_round, ["sentiment", "term"], ["n"])
    # Labels: one row per round and class, bounded by rounds x allowed labels.
    grid = vocabulary.join(F.broadcast(labels.select("round", "sentiment", "label_index")), "round")
    full = grid.join(counts, ["round", "sentiment", "term"], "left").withColumn(
        "n", F.coalesce("n", F.lit(0)).cast("bigint")
    )
    per_label = Window.partitionBy("round", "sentiment")
    likelihoods = full.select(
        "round",
        "sentiment",
        "label_index",
        "term",
        F.log(
            (F.col("n") + smoothing)
            / (F.sum("n").over(per_label) + F.count(F.lit(1)).over(per_label) * smoothing)
        ).alias("log_likelihood"),
    )
    return vocabulary, labels, likelihoods


def rows_per_round(train: DataFrame, last_round: int) -> DataFrame:
    """Training rows in each round."""
    per_slice = train.groupBy("first_round").agg(F.count(F.lit(1)).alias("n_train"))
    return _to_rounds(per_slice, last_round, [], ["n_train"])


def predict_rounds(test: DataFrame, labels: DataFrame, likelihoods: DataFrame, last_round: int, words_col: str = "words") -> DataFrame:
    """Predicted label name of every test row (``rid``) in every round.

    A row with no known term in a round gets that round's most frequent
    label (the prior's arg-max, label index 0).
    """
    from moodtally.operators.joins import is_small

    # A test row meets every round and label.  All of that happens where the row
    # is: rows are dealt out once, before their terms are counted.
    parts = int(test.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    term_counts = (
        test.select("rid", words_col)
        .repartition(parts, "rid")
        .select("rid", F.explode(words_col).alias("term"))
        .groupBy("rid", "term")
        .agg(F.count(F.lit(1)).alias("x"))
    )
    # One row per round and term, with its likelihoods in label order.  When its
    # checked size allows, this model-sized table is broadcast; beyond that the
    # shuffle join relies on adaptive skew splitting.
    cell = F.struct("label_index", "log_likelihood")
    models = likelihoods.groupBy("round", "term").agg(F.array_sort(F.collect_list(cell))["log_likelihood"].alias("by_label"))
    side = F.broadcast(models) if is_small(models) else models
    sums = (
        term_counts.join(side, "term")
        .select("rid", "round", "x", F.posexplode("by_label").alias("label_index", "log_likelihood"))
        .groupBy("rid", "round", "label_index")
        .agg(F.sum(F.col("x") * F.col("log_likelihood")).alias("s"))
    )
    # Priors and fallbacks: one row per round and class at most.
    priors = labels.select("round", "sentiment", "label_index", "log_prior")
    raw = sums.join(F.broadcast(priors), ["round", "label_index"]).select(
        "rid", "round", "sentiment", "label_index", (F.col("s") + F.col("log_prior")).alias("raw")
    )
    best = raw.groupBy("rid", "round").agg(
        F.max_by("sentiment", F.struct(F.col("raw"), -F.col("label_index"))).alias("predicted")
    )
    fallback = labels.where(F.col("label_index") == 0).select("round", F.col("sentiment").alias("prior_best"))
    every = test.select(
        "rid", F.col("sentiment").alias("true_label"), F.explode(F.sequence(F.lit(0), F.lit(last_round))).alias("round")
    )
    return (
        every.join(best, ["rid", "round"], "left")
        .join(F.broadcast(fallback), "round", "left")
        .select("rid", "round", "true_label", F.coalesce("predicted", "prior_best").alias("predicted"))
    )


def weighted_f1_by_round(predictions: DataFrame) -> DataFrame:
    """Support-weighted F1 per round from (round, true_label, predicted)."""
    pairs = predictions.groupBy("round", "true_label", "predicted").agg(F.count(F.lit(1)).alias("n"))
    per_name = pairs.select(
        "round",
        F.explode(
            F.array(
                F.struct(
                    F.col("true_label").alias("name"),
                    F.col("n").alias("support"),
                    F.lit(0).cast("bigint").alias("n_predicted"),
                    F.when(F.col("true_label") == F.col("predicted"), F.col("n"))
                    .otherwise(F.lit(0))
                    .cast("bigint")
                    .alias("correct"),
                ),
                F.struct(
                    F.col("predicted").alias("name"),
                    F.lit(0).cast("bigint").alias("support"),
                    F.col("n").alias("n_predicted"),
                    F.lit(0).cast("bigint").alias("correct"),
                ),
            )
        ).alias("r"),
    )
    per_class = per_name.groupBy("round", F.col("r.name").alias("name")).agg(
        F.sum("r.support").alias("support"),
        F.sum("r.n_predicted").alias("n_predicted"),
        F.sum("r.correct").alias("correct"),
    )
    precision = F.when(F.col("n_predicted") > 0, F.col("correct") / F.col("n_predicted")).otherwise(0.0)
    recall = F.when(F.col("support") > 0, F.col("correct") / F.col("support")).otherwise(0.0)
    pr = per_class.select("round", "support", precision.alias("p"), recall.alias("r"))
    f1 = F.when(F.col("p") + F.col("r") > 0, 2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r"))).otherwise(0.0)
    return pr.groupBy("round").agg(
        (F.sum(f1 * F.col("support")) / F.sum("support")).alias("weighted_f1")
    )
