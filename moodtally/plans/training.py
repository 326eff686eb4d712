"""Training-side jobs over a data folder holding ``emotion_corpus`` (and
``corpus_additions`` for retraining).

Each public function takes ``(spark, data_dir)`` and returns a DataFrame; the
job ``train_emotion_model`` also writes the model and its reports.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodtally.functions.text import tokenize
from moodtally.operators import corpus as C
from moodtally.operators import features as FE
from moodtally.operators import metrics as M
from moodtally.operators import naive_bayes as NB
from moodtally.operators import reports as R
from moodtally.session import modified_at, run_dir, stable_dir, write_table
from moodtally.sources.tables import read_corpus_csv, read_table

VOCAB_SIZE = 10000
MIN_DF = 5
SMOOTHING = 1.0
SPLIT_SEED = 100
TRAIN_PERCENT = 80


# ---------------------------------------------------------------- corpus


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "emotion_corpus")


def clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the labelled corpus usable for training."""
    return C.clean_corpus(corpus(spark, data_dir))


def corpus_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows cleaning rejects, each with the reason, written to a quarantine table."""
    return write_table(spark, C.quarantine(corpus(spark, data_dir)), "quarantine/emotion_corpus")


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw label values with counts, allowed flag and likely intended label."""
    return C.label_audit(corpus(spark, data_dir))


def corpus_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows per label, largest first."""
    return C.class_distribution(clean_corpus(spark, data_dir)).select(
        "sentiment", "n", F.col("rank").cast("int")
    )


def split_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned corpus with its deterministic 80/20 split columns."""
    return C.assign_split(clean_corpus(spark, data_dir), "tweet_id", SPLIT_SEED, TRAIN_PERCENT)


def corpus_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test assignment of every cleaned row."""
    return split_corpus(spark, data_dir).select("tweet_id", "sentiment", "bucket", "split")


def corpus_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows on each side of the 80/20 split ('train' and 'test', 0 if empty)."""
    return C.split_sizes(split_corpus(spark, data_dir))


def corpus_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five cleaned rows with author and text cut to 30 code points."""
    return C.preview(clean_corpus(spark, data_dir))


def corpus_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw corpus ids that occur more than once, and whether their copies disagree."""
    return C.duplicate_ids(corpus(spark, data_dir))


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word tokens of every split corpus row, as the model sees them."""
    return split_corpus(spark, data_dir).select(
        "tweet_id", "split", tokenize("content").alias("words")
    )


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts and shares on each side of the split beside the corpus shares."""
    return C.split_class_balance(split_corpus(spark, data_dir))


# ---------------------------------------------------------------- features


def _train_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        split_corpus(spark, data_dir)
        .where(F.col("split") == "train")
        .select("sentiment", tokenize("content").alias("words"))
    )


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training vocabulary with counts and 0-based index."""
    return FE.fit_vocabulary(_train_tokens(spark, data_dir), "words", VOCAB_SIZE, MIN_DF)


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw known-term counts of every cleaned row."""
    rows = tokenize_corpus(spark, data_dir)
    vocab = fit_vocabulary(spark, data_dir)
    return FE.bag_of_words(rows, vocab, ["tweet_id", "split"], "words").select(
        "tweet_id", "split", "term_index", "n"
    )


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training labels numbered from 0, most frequent first (the class numbering)."""
    return FE.index_labels(_train_tokens(spark, data_dir), "sentiment")


def class_priors(label_index: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Smoothed log-priors from per-label training counts (``n``)."""
    everything = Window.partitionBy()
    total = F.sum("n").over(everything)
    k = F.count(F.lit(1)).over(everything)
    return label_index.select(
        "sentiment",
        "label_index",
        F.col("n").alias("n_docs"),
        F.log((F.col("n") + smoothing) / (total + k * smoothing)).alias("log_prior"),
    )


def nb_class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed log-priors of every training label."""
    return class_priors(index_labels(spark, data_dir))


def term_likelihoods(
    train_tokens: DataFrame,
    vocabulary: DataFrame,
    labels: list[str],
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Per label and vocabulary term: count and smoothed log-likelihood.

    The label x term grid is the output itself (K x V rows, V bounded by the
    vocabulary size); it is made by expanding each vocabulary row over the
    model's label names, and the sparse counts are joined onto it.
    """
    terms = vocabulary.select("term")
    counts = (
        train_tokens.select("sentiment", F.explode("words").alias("term"))
        .join(F.broadcast(terms), "term")  # at most VOCAB_SIZE terms
        .groupBy("sentiment", "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = terms.select(F.explode(F.array(*[F.lit(x) for x in labels])).alias("sentiment"), "term")
    full = grid.join(counts, ["sentiment", "term"], "left").select(
        "sentiment", "term", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )
    per_label = Window.partitionBy("sentiment")
    v = F.count(F.lit(1)).over(per_label)
    s = F.sum("n").over(per_label)
    return full.select(
        "sentiment",
        "term",
        "n",
        F.log((F.col("n") + smoothing) / (s + v * smoothing)).alias("log_likelihood"),
    )


def nb_term_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed log-likelihood of every vocabulary term under every label."""
    tokens = _train_tokens(spark, data_dir)
    labels = [r.sentiment for r in index_labels(spark, data_dir).orderBy("label_index").collect()]
    return term_likelihoods(tokens, fit_vocabulary(spark, data_dir), labels)


# ---------------------------------------------------------------- model

_MODELS: dict[tuple[str, str, int], PipelineModel] = {}


def fit_model(split_df: DataFrame) -> NB.FittedModel:
    """Fit the classifier on the train rows of a split corpus."""
    train = split_df.where(F.col("split") == "train")
    return NB.fit(train, "content", "sentiment", VOCAB_SIZE, MIN_DF, SMOOTHING)


def data_id(data_dir: str) -> str:
    """The same name for a data folder whatever the working directory."""
    return data_dir if "://" in data_dir else os.path.abspath(data_dir)


def model_path_for(spark: SparkSession, data_dir: str) -> str:
    """The saved-model folder the streaming jobs use for one data folder."""
    return stable_dir(spark, "models", data_id(data_dir))


def load_or_train(spark: SparkSession, data_dir: str, model_path: str | None = None) -> PipelineModel:
    """Load the model saved at ``model_path``; train and save it if absent or incomplete.

    A saved model is used as it is, even if the corpus has changed since.
    """
    path = model_path or model_path_for(spark, data_dir)
    if not NB.is_saved(spark, path):
        NB.save(fit_model(split_corpus(spark, data_dir)).model, path, overwrite=True)
    # The time tells a model that was replaced since from the one in memory.
    key = (spark.sparkContext.applicationId, path, modified_at(spark, f"{path}/metadata"))
    if key not in _MODELS:
        _MODELS[key] = NB.load(path)
    return _MODELS[key]


def _test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_corpus(spark, data_dir).where(F.col("split") == "test")


def _scored_test(model: PipelineModel, test: DataFrame, probabilities: bool = False) -> DataFrame:
    return NB.score(model, test, "content", keep_probabilities=probabilities)


SCORE_COLUMNS = ["tweet_id", "sentiment", "prediction", "predicted_sentiment", "confidence"]


def score_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test row classified by the model fitted on the train rows."""
    model = load_or_train(spark, data_dir)
    return _scored_test(model, _test_rows(spark, data_dir)).select(*SCORE_COLUMNS)


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted F1 of the test-split predictions (one row)."""
    return M.weighted_f1(score_test_split(spark, data_dir))


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class name on the test split."""
    return M.per_class_metrics(score_test_split(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows per (true label, predicted label) pair."""
    return M.confusion_matrix(score_test_split(spark, data_dir))


def top_confident_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most confident test predictions of each predicted class."""
    model = load_or_train(spark, data_dir)
    return R.top_confident_per_class(_scored_test(model, _test_rows(spark, data_dir)))


def top_per_class_vector_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of each class ordered by the whole probability vector."""
    model = load_or_train(spark, data_dir)
    scored = _scored_test(model, _test_rows(spark, data_dir), probabilities=True)
    return R.top_per_class_vector_order(scored)


def predictions_for_class(spark: SparkSession, data_dir: str, class_index: int = 0) -> DataFrame:
    """All test rows predicted as one class index, with both indexes."""
    model = load_or_train(spark, data_dir)
    scored = _scored_test(model, _test_rows(spark, data_dir))
    return R.predictions_for_class(scored, NB.model_labels(model), class_index)


# ---------------------------------------------------------------- jobs

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("n_clean", T.LongType()),
        T.StructField("n_train", T.LongType()),
        T.StructField("n_test", T.LongType()),
        T.StructField("vocabulary_size", T.IntegerType()),
        T.StructField("labels", T.ArrayType(T.StringType())),
        T.StructField("weighted_f1", T.DoubleType()),
    ]
)


def train_and_report(
    spark: SparkSession,
    split_df: DataFrame,
    model_path: str,
    overwrite: bool = False,
    test_df: DataFrame | None = None,
) -> tuple[DataFrame, PipelineModel]:
    """Fit on the train rows, evaluate on the test rows, save model and reports.

    Reports written beside the model: class distribution, split sizes and the
    ten most confident test predictions per predicted class.  Returns the
    one-row summary and the fitted model.
    """
    from pyspark import StorageLevel

    split_df = split_df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = fit_model(split_df)
        NB.save(fitted.model, model_path, overwrite=overwrite)
        test = test_df if test_df is not None else split_df.where(F.col("split") == "test")
        # Scored once, used by the review report and by the F1 figure.
        scored = NB.score(fitted.model, test, "content").persist(StorageLevel.MEMORY_AND_DISK)
        reports = f"{model_path}-reports"
        C.class_distribution(split_df).write.mode("overwrite").parquet(f"{reports}/class_distribution")
        C.split_sizes(split_df).write.mode("overwrite").parquet(f"{reports}/split_sizes")
        R.top_confident_per_class(scored).write.mode("overwrite").parquet(f"{reports}/top_confident")
        # A few scalars, not data: the counts and the single quality figure.
        counts = split_df.agg(
            F.count(F.lit(1)).alias("n_clean"),
            F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
            F.count(F.when(F.col("split") == "test", 1)).alias("n_test"),
        ).first()
        f1 = M.weighted_f1(scored).first()
        scored.unpersist()
    finally:
        split_df.unpersist()
    labels = fitted.labels
    vocab_size = len(NB.model_vocabulary(fitted.model))
    row = (
        counts.n_clean,
        counts.n_train,
        f1.n_test if test_df is not None else counts.n_test,
        vocab_size,
        labels,
        f1.weighted_f1,
    )
    return spark.createDataFrame([row], SUMMARY_SCHEMA), fitted.model


def train_emotion_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The whole training job: clean, split, fit, evaluate, save."""
    path = model_path or run_dir(spark, "trained")
    summary, _ = train_and_report(spark, split_corpus(spark, data_dir), path)
    return summary


def train_from_csv(spark: SparkSession, csv_path: str, model_path: str | None = None) -> DataFrame:
    """The whole training job on a labelled corpus kept as CSV."""
    rows = C.clean_corpus(read_corpus_csv(spark, csv_path))
    split = C.assign_split(rows, "tweet_id", SPLIT_SEED, TRAIN_PERCENT)
    return train_and_report(spark, split, model_path or run_dir(spark, "trained"))[0]


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save to a new path, load back and score the test split with the copy."""
    path = run_dir(spark, "saved")
    fitted = fit_model(split_corpus(spark, data_dir))
    NB.save(fitted.model, path)
    loaded = NB.load(path)
    return _scored_test(loaded, _test_rows(spark, data_dir)).select(*SCORE_COLUMNS)


def load_or_train_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Use the saved model at ``model_path`` (training it only if absent) and
    score the test split with it."""
    model = load_or_train(spark, data_dir, model_path)
    return _scored_test(model, _test_rows(spark, data_dir)).select(*SCORE_COLUMNS)


# ---------------------------------------------------------------- additions


def additions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_additions")


def clean_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later labelled rows that pass the corpus cleaning rules."""
    return C.clean_corpus(additions(spark, data_dir))


def clean_corpus_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the additions: rejected rows go to a quarantine table with
    their reason; the rows that pass are returned."""
    write_table(spark, additions_quarantine(spark, data_dir), "quarantine/corpus_additions")
    return clean_additions(spark, data_dir)


def additions_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later labelled rows that cleaning rejects, with the reason."""
    return C.quarantine(additions(spark, data_dir))


def combined_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean corpus plus clean additions (labelling time dropped), split."""
    rows = clean_corpus(spark, data_dir).unionByName(
        clean_additions(spark, data_dir).drop("labelled_at")
    )
    return C.assign_split(rows, "tweet_id", SPLIT_SEED, TRAIN_PERCENT)


def retrain_with_additions(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Refit from scratch on corpus and additions; save as a new model."""
    path = model_path or run_dir(spark, "retrained")
    summary, _ = train_and_report(spark, combined_corpus(spark, data_dir), path)
    return summary


def _utc_date(ts) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def incremental_retrain_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit after each labelling day of the additions; evaluate every round
    on the corpus's own test rows.

    All rounds are fitted together from per-day sufficient statistics (see
    ``operators.nested_fits``), so the job is a fixed set of distributed
    aggregations whatever the number of days, with exactly the numbers a
    separate fit per round would give.
    """
    from moodtally.operators import nested_fits as NF
    from moodtally.session import work_dir

    work_dir(spark)  # checkpoints below go to the shared work folder
    base = split_corpus(spark, data_dir)
    added = C.assign_split(
        clean_additions(spark, data_dir).withColumn("day", _utc_date(F.col("labelled_at"))),
        "tweet_id",
        SPLIT_SEED,
        TRAIN_PERCENT,
    )
    # One row per labelling day: bounded by the calendar span of the additions.
    days = added.select("day").distinct().withColumn(
        "first_round", F.row_number().over(Window.orderBy("day")).cast("int")
    )
    last_round = days.count()
    train = base.where(F.col("split") == "train").select(
        F.lit(0).alias("first_round"), "sentiment", tokenize("content").alias("words")
    ).unionByName(
        added.where(F.col("split") == "train")
        .join(F.broadcast(days), "day")  # one row per labelling day
        .select("first_round", "sentiment", tokenize("content").alias("words"))
    )
    test = (
        base.where(F.col("split") == "test")
        .select("sentiment", tokenize("content").alias("words"))
        .withColumn("rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    from pyspark import StorageLevel

    vocabulary, labels, likelihoods = NF.fit_rounds(train, last_round, VOCAB_SIZE, MIN_DF, SMOOTHING)
    # Model-sized tables, reused by scoring and the summary.
    labels = labels.persist(StorageLevel.MEMORY_AND_DISK)
    likelihoods = likelihoods.persist(StorageLevel.MEMORY_AND_DISK)
    f1 = NF.weighted_f1_by_round(NF.predict_rounds(test, labels, likelihoods, last_round))
    n_train = NF.rows_per_round(train, last_round)
    vocab_size = vocabulary.groupBy("round").agg(F.count(F.lit(1)).cast("int").alias("vocabulary_size"))
    rounds = days.select(F.col("first_round").alias("round"), F.col("day").alias("through_date")).unionByName(
        spark.createDataFrame([(0, None)], "round int, through_date date")
    )
    result = (
        rounds.join(n_train, "round", "left")
        .join(vocab_size, "round", "left")
        .join(f1, "round", "left")
        .select(
            F.col("round").cast("int").alias("round"),
            "through_date",
            F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"),
            F.coalesce("vocabulary_size", F.lit(0)).cast("int").alias("vocabulary_size"),
            "weighted_f1",
        )
        .checkpoint(eager=True)
    )
    labels.unpersist()
    likelihoods.unpersist()
    return result
