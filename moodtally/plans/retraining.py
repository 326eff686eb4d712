"""Jobs that tune the model, or put a retrained one beside that in use.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtally.functions.text import tokenize
from moodtally.operators import corpus as C
from moodtally.operators import features as FE
from moodtally.operators import metrics as M
from moodtally.operators import naive_bayes as NB
from moodtally.operators import posts as P
from moodtally.plans import feed, training
from moodtally.session import run_dir, write_table
from moodtally.sources import models
from moodtally.sources import tally_store as TS
from moodtally.sources import training_counts


FOLDS = 5
FITS_AT_ONCE = 8


def _predictions(train: DataFrame, test: DataFrame, smoothing: float, min_df: int, path: str | None = None) -> DataFrame:
    """``test`` classified by a model fitted on ``train``, which is saved at ``path``.

    Without any term to go by, every row gets the most frequent label, and
    there is no model to save.
    """
    try:
        model = NB.fit(train, vocab_size=training.VOCAB_SIZE, min_df=min_df, smoothing=smoothing).model
    except NB.NoTerms:
        top = FE.index_labels(train).where("label_index = 0").first()
        return test.withColumn("predicted_sentiment", F.lit(top and top.sentiment).cast("string"))
    if path:
        NB.save(model, path)
    return NB.score(model, test)


def tune_emotion_model(
    spark: SparkSession,
    data_dir: str,
    smoothings: tuple[float, ...] = (0.1, 1.0, 10.0),
    min_dfs: tuple[int, ...] = (2, 5, 10),
    model_path: str | None = None,
) -> DataFrame:
    """Choose smoothing and vocabulary threshold by five-fold cross-validation.

    The pair with the best mean F1 (ties: lower smoothing, then lower
    threshold) is fitted again on all training rows, tested on the test rows
    and saved.  The number of fits depends on the candidates alone; several
    run at a time, as each is a row of short jobs.
    """
    rows = training.split_corpus(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = (rows.where(F.col("split") == side) for side in ("train", "test"))
    fold = F.col("bucket") % FOLDS
    pairs = [(s, m) for s in sorted(smoothings) for m in sorted(min_dfs)]

    def fold_f1(job: tuple[tuple[float, int], int]) -> float | None:
        (smoothing, min_df), held_out = job
        scored = _predictions(train.where(fold != held_out), train.where(fold == held_out), smoothing, min_df)
        return M.weighted_f1(scored).first().weighted_f1

    try:
        with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
            found = list(pool.map(fold_f1, [(pair, k) for pair in pairs for k in range(FOLDS)]))
        means = []
        for i in range(len(pairs)):
            of_pair = [f1 for f1 in found[i * FOLDS : (i + 1) * FOLDS] if f1 is not None]
            means.append(sum(of_pair) / len(of_pair) if of_pair else None)
        best = max(range(len(pairs)), key=lambda i: (round(means[i] or 0.0, 6), -i))
        scored = _predictions(train, test, *pairs[best], model_path or run_dir(spark, "tuned"))
        test_f1 = M.weighted_f1(scored).first().weighted_f1
    finally:
        rows.unpersist()
    result = [(*pair, mean, i == best, test_f1 if i == best else None) for i, (pair, mean) in enumerate(zip(pairs, means))]
    return spark.createDataFrame(result, "smoothing double, min_df int, mean_f1 double, chosen boolean, test_f1 double")


def _retrained(spark: SparkSession, data_dir: str) -> str:
    """Fit a model on the corpus and its additions; returns where it is saved."""
    path = run_dir(spark, "retrained")
    NB.save(training.fit_model(training.combined_corpus(spark, data_dir)).model, path)
    return path


def promote_retrained_model(spark: SparkSession, data_dir: str, register: str | None = None) -> DataFrame:
    """Compare the model in use with one retrained on the later additions, on
    the test rows of both, and switch to the new one if it is no worse.

    A switch publishes the new model in the folder ``register``, where running
    jobs look for it; the models before it are kept.  If the register has a
    model, that is the one in use.
    """
    register = register or run_dir(spark, "model-register")
    training.load_or_train(spark, data_dir)
    current = models.current(spark, register) or training.model_path_for(spark, data_dir)
    fitted = {"current": NB.load(current), "candidate": NB.load(_retrained(spark, data_dir))}
    test = training.combined_corpus(spark, data_dir).where(F.col("split") == "test")
    # One row of two figures for each model.
    found = {name: M.weighted_f1(NB.score(model, test)).first() for name, model in fitted.items()}
    f1 = {name: row.weighted_f1 for name, row in found.items()}
    better = f1["candidate"] is not None and round(f1["candidate"], 6) >= round(f1["current"], 6)
    if better:
        models.publish(spark, register, fitted["candidate"])
    rows = [(name, row.n_test, row.weighted_f1, (name == "candidate") == better) for name, row in found.items()]
    return spark.createDataFrame(rows, "model string, n_test bigint, weighted_f1 double, in_use boolean")


def promotion_significance(spark: SparkSession, data_dir: str, register: str | None = None) -> DataFrame:
    """Whether the gain in F1 of a retrained model over the one in use is more than chance.

    Compares the models of ``promote_retrained_model`` on the same rows, but
    switches nothing.  ``low`` and ``high`` hold 95 % of the gains that other
    test rows of this kind would show.
    """
    first = training.load_or_train(spark, data_dir)
    current = models.current(spark, register) if register else None
    test = training.combined_corpus(spark, data_dir).where(F.col("split") == "test").select("sentiment", "content")
    old = NB.score(NB.load(current) if current else first, test).select("sentiment", "content", F.col("predicted_sentiment").alias("before"))
    both = NB.score(NB.load(_retrained(spark, data_dir)), old).withColumnRenamed("predicted_sentiment", "after")
    n_test, f1_current, f1_candidate, low, high = M.f1_gain(both)
    row = (n_test, f1_current, f1_candidate, low, high, n_test > 0 and (low > 0 or high < 0))
    return spark.createDataFrame([row], "n_test bigint, f1_current double, f1_candidate double, low double, high double, significant boolean")


def retally_after_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and class: matched deliveries under the old model and under one
    retrained on the later additions.

    The new tallies become the store's next version; until then readers see
    the old ones.
    """
    old = training.load_or_train(spark, data_dir)
    new = NB.load(_retrained(spark, data_dir))
    posts = feed.deliveries(spark, data_dir).select(tokenize("content").alias("tokens"))
    before = NB.score(old, posts, words_col="tokens").select("tokens", F.col("predicted_sentiment").alias("before"))
    both = NB.score(new, before, words_col="tokens").select("tokens", "before", F.col("predicted_sentiment").alias("after"))
    # Each delivery is classified once by each model, and counted by term sets.
    sets = P.term_sets(feed.subscription_terms(spark, data_dir))
    routed = P.route(both, sets.index, words_col="tokens").groupBy("key", "before", "after").agg(F.count("*").alias("n"))
    moves = write_table(spark, sets.per_key(routed), "class-moves")
    sides = F.explode(
        F.array(
            F.struct(F.col("before").alias("sentiment"), F.col("n").alias("n_before"), F.lit(0).alias("n_after")),
            F.struct(F.col("after").alias("sentiment"), F.lit(0).alias("n_before"), F.col("n").alias("n_after")),
        )
    )
    tallies = moves.select("key", sides.alias("s")).groupBy("key", "s.sentiment").agg(
        F.sum("s.n_before").alias("n_before"), F.sum("s.n_after").alias("n_after")
    )
    store = run_dir(spark, "retallied")
    for side in ("n_before", "n_after"):
        TS.publish(spark, tallies.where(F.col(side) > 0).select("key", "sentiment", F.col(side).alias("n")), store)
    return tallies.withColumnRenamed("sentiment", "predicted_sentiment")


def retrain_with_relabels(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Correct the model with later labels, which replace a post's earlier ones.

    Counts of the corpus are kept under ``root`` and changed by the additions
    alone; the model is fitted from the counts.  Returns a summary in one row.
    """
    root = root or run_dir(spark, "training-counts")
    later = C.assign_split(training.clean_additions(spark, data_dir), "tweet_id", training.SPLIT_SEED, training.TRAIN_PERCENT)
    training_counts.take(spark, root, "corpus", training.split_corpus(spark, data_dir))
    training_counts.take(spark, root, "additions", later)
    model = training_counts.fit(spark, root, training.VOCAB_SIZE, training.MIN_DF, training.SMOOTHING)
    f1 = M.weighted_f1(NB.score(model, training_counts.test_rows(spark, root)))
    side = lambda name: F.coalesce(F.sum(F.when(F.col("split") == name, F.col("n"))), F.lit(0))
    sizes = training_counts.label_counts(spark, root).agg(
        F.sum("n").alias("n_clean"),
        F.sum(F.col("n_taken") - F.col("n")).alias("n_withdrawn"),
        side("train").alias("n_train"),
        side("test").alias("n_test"),
        F.lit(len(NB.model_vocabulary(model))).alias("vocabulary_size"),
        F.array(*[F.lit(name) for name in NB.model_labels(model)]).alias("labels"),
    )
    return sizes.join(f1, "n_test").select(
        "n_clean", "n_withdrawn", "n_train", "n_test", "vocabulary_size", "labels", "weighted_f1"
    )
