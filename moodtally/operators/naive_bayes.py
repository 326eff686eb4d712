"""Multinomial Naive Bayes emotion classifier on Spark ML.

Training computes the vocabulary and the label numbering with DataFrame
aggregations (deterministic order), then fits Spark ML's ``NaiveBayes`` on
sparse term-count vectors; the fit is a tree aggregation of one dense vector
per class, so nothing but the K x V weight matrix reaches the driver.

The fitted model is a ``PipelineModel`` of row-wise stages only (tokenize,
count, classify, decode), so scoring is map-only: it works the same on a
batch table and on a streaming DataFrame, with no shuffle.

Model formulas, with N training rows, K labels, V terms and smoothing l:
``log_prior_c = ln((N_c + l) / (N + K*l))`` and
``log_likelihood_cw = ln((n_cw + l) / (S_c + V*l))``.  A row's raw score is
``log_prior_c + sum_w x_w * log_likelihood_cw``; probabilities are the softmax
of the raw scores and the prediction is the arg-max (lowest index on ties).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    CountVectorizerModel,
    IndexToString,
    SQLTransformer,
    StringIndexerModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtally.functions.text import TOKEN_PATTERN
from moodtally.operators.features import fit_vocabulary, index_labels, number_terms
from moodtally.session import path_exists

TEXT_COL = "content"
WORDS = "mt_words"
FEATURES = "mt_features"
RAW = "mt_raw"
PROBABILITY = "mt_probability"
PREDICTION = "mt_prediction"
PREDICTED_NAME = "mt_predicted_sentiment"
INTERNAL = (WORDS, FEATURES, RAW, PROBABILITY, PREDICTION, PREDICTED_NAME)

def _tokenize_sql(pattern: str = TOKEN_PATTERN) -> str:
    """Tokenizer stage: the same expression as functions.text.tokenize, with
    null text read as empty so deleted posts score as posts with no known word."""
    if "'" in pattern:
        raise ValueError("token pattern may not contain a quote")
    escaped = pattern.replace("\\", "\\\\")
    return (
        f"SELECT *, regexp_extract_all(lower(coalesce({TEXT_COL}, '')), "
        f"'{escaped}', 0) AS {WORDS} FROM __THIS__"
    )


_TOKENIZE_SQL = _tokenize_sql()


@dataclass
class FittedModel:
    """A fitted classifier with the tables it was built from."""

    model: PipelineModel
    vocabulary: DataFrame
    label_index: DataFrame

    @property
    def labels(self) -> list[str]:
        return model_labels(self.model)


def model_labels(model: PipelineModel) -> list[str]:
    """Label names in label-index order."""
    for stage in model.stages:
        if isinstance(stage, IndexToString):
            return list(stage.getLabels())
    raise ValueError("model has no label decoder")


def model_vocabulary(model: PipelineModel) -> list[str]:
    for stage in model.stages:
        if isinstance(stage, CountVectorizerModel):
            return list(stage.vocabulary)
    raise ValueError("model has no vocabulary")


def nb_stage(model: PipelineModel):
    from pyspark.ml.classification import NaiveBayesModel

    for stage in model.stages:
        if isinstance(stage, NaiveBayesModel):
            return stage
    raise ValueError("model has no Naive Bayes stage")


class NoTerms(ValueError):
    """The training rows leave the vocabulary empty."""


def fit(
    train: DataFrame,
    text_col: str = "content",
    label_col: str = "sentiment",
    vocab_size: int = 10000,
    min_df: int = 5,
    smoothing: float = 1.0,
    token_pattern: str = TOKEN_PATTERN,
) -> FittedModel:
    """Fit tokenizer, vocabulary, label index and Naive Bayes on ``train``.

    ``train`` holds text and label; repeated rows count each time.  Rows with
    a null label or text are not training rows and must be cleaned away first.
    ``token_pattern`` is stored in the model's tokenizer stage.
    """
    tokenizer = SQLTransformer(statement=_tokenize_sql(token_pattern))
    rows = train.select(F.col(text_col).alias(TEXT_COL), F.col(label_col).alias("sentiment"))
    tokens = tokenizer.transform(rows).select("sentiment", WORDS)
    tokens = tokens.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        vocabulary = fit_vocabulary(tokens, WORDS, size=vocab_size, min_df=min_df)
        label_index = index_labels(tokens, "sentiment")
        # Model-sized results: at most vocab_size terms and one name per class.
        terms = [r.term for r in vocabulary.orderBy("term_index").collect()]
        labels = [r.sentiment for r in label_index.orderBy("label_index").collect()]
        if not terms:
            raise NoTerms("no term reaches the document-frequency threshold")
        counter = CountVectorizerModel.from_vocabulary(
            terms, inputCol=WORDS, outputCol=FEATURES
        )
        indexer = StringIndexerModel.from_labels(
            labels, inputCol="sentiment", outputCol="mt_label"
        )
        vectors = indexer.transform(counter.transform(tokens))
        nb = _estimator(smoothing).fit(vectors)
    finally:
        tokens.unpersist()
    decoder = IndexToString(inputCol=PREDICTION, outputCol=PREDICTED_NAME, labels=labels)
    model = PipelineModel(stages=[tokenizer, counter, nb, decoder])
    return FittedModel(model=model, vocabulary=vocabulary, label_index=label_index)


def _estimator(smoothing: float) -> NaiveBayes:
    return NaiveBayes(
        featuresCol=FEATURES,
        labelCol="mt_label",
        predictionCol=PREDICTION,
        probabilityCol=PROBABILITY,
        rawPredictionCol=RAW,
        smoothing=smoothing,
        modelType="multinomial",
    )


def fit_counts(
    rows: DataFrame, terms: DataFrame, vocab_size: int = 10000, min_df: int = 5, smoothing: float = 1.0
) -> PipelineModel:
    """The model that ``fit`` gives, from counts instead of training rows.

    ``rows`` has the number ``n`` of training rows of each ``sentiment``;
    ``terms`` has ``total_count`` and ``doc_count`` of each ``sentiment, term``.
    """
    totals = terms.groupBy("term").agg(F.sum("total_count").alias("total_count"), F.sum("doc_count").alias("doc_count"))
    # Model-sized: at most vocab_size terms and one count per class.
    vocabulary = number_terms(totals, vocab_size, min_df).orderBy("term_index").select("term", "term_index").collect()
    if not vocabulary:
        raise NoTerms("no term reaches the document-frequency threshold")
    classes = rows.where("n > 0").orderBy(F.desc("n"), "sentiment").select("sentiment", "n").collect()
    labels = [c.sentiment for c in classes]
    names = F.array(*[F.struct(F.lit(c.sentiment).alias("sentiment"), F.lit(float(i)).alias("mt_label"), F.lit(c.n).alias("n")) for i, c in enumerate(classes)])
    grid = rows.sparkSession.createDataFrame(vocabulary).select("term", "term_index", F.inline(names))
    counted = grid.join(terms.select("sentiment", "term", "total_count"), ["sentiment", "term"], "left")
    cell = F.struct("term_index", F.coalesce("total_count", F.lit(0)).cast("double").alias("count"))
    sums = counted.groupBy("mt_label", "n").agg(F.array_sort(F.collect_list(cell))["count"].alias("sums"))
    # A class is one row with all its counts, and one without any that stands for its other rows.
    others = F.transform("sums", lambda _: F.lit(0.0))
    parts = F.array(F.struct(F.col("sums"), F.lit(1.0).alias("weight")), F.struct(others.alias("sums"), (F.col("n") - 1.0).alias("weight")))
    vectors = sums.select("mt_label", F.explode(parts).alias("p")).select("mt_label", "p.weight", array_to_vector("p.sums").alias(FEATURES))
    nb = _estimator(smoothing).setWeightCol("weight").fit(vectors.where("weight > 0"))
    return PipelineModel(
        stages=[
            SQLTransformer(statement=_TOKENIZE_SQL),
            CountVectorizerModel.from_vocabulary([v.term for v in vocabulary], inputCol=WORDS, outputCol=FEATURES),
            nb,
            IndexToString(inputCol=PREDICTION, outputCol=PREDICTED_NAME, labels=labels),
        ]
    )


def vectorize(df: DataFrame, vocabulary: list[str], words_col: str = "words", out: str = "features") -> DataFrame:
    """Raw term-count vectors over ``vocabulary`` (unknown terms ignored)."""
    counter = CountVectorizerModel.from_vocabulary(vocabulary, inputCol=words_col, outputCol=out)
    return counter.transform(df)


def score(
    model: PipelineModel,
    df: DataFrame,
    text_col: str = "content",
    keep_probabilities: bool = False,
    words_col: str | None = None,
) -> DataFrame:
    """Classify each row of ``df`` by its ``text_col``.

    Adds ``prediction`` (int label index), ``predicted_sentiment`` and
    ``confidence`` (the predicted class's probability); with
    ``keep_probabilities`` also ``probabilities`` (array, label-index order).
    When the rows already carry their tokens (``words_col``, made by
    ``functions.text.tokenize``), the tokenizer stage is skipped.
    Map-only: usable on batch and streaming frames alike.
    """
    if words_col is not None and isinstance(model.stages[0], SQLTransformer):
        frame = df.withColumn(WORDS, F.col(words_col))
        out = PipelineModel(stages=model.stages[1:]).transform(frame)
    else:
        renamed = text_col != TEXT_COL
        if renamed and TEXT_COL in df.columns:
            raise ValueError(f"input already has a column named {TEXT_COL}")
        frame = df.withColumn(TEXT_COL, F.col(text_col)) if renamed else df
        out = model.transform(frame)
    probs = vector_to_array(F.col(PROBABILITY))
    pred = F.col(PREDICTION).cast("int")
    extra = [
        pred.alias("prediction"),
        F.col(PREDICTED_NAME).alias("predicted_sentiment"),
        F.element_at(probs, pred + 1).alias("confidence"),
    ]
    if keep_probabilities:
        extra.append(probs.alias("probabilities"))
    base = [c for c in df.columns if c not in ("prediction", "predicted_sentiment", "confidence")]
    return out.select(*base, *extra)


def decode(prediction, model: PipelineModel, labels: list[str] | None = None):
    """Column: the class name of a label index (null outside the label list).

    Names come from the fitted model; an explicit ``labels`` list (for
    renamed classes) must have one name per class.
    """
    fitted = model_labels(model)
    if labels is not None and len(labels) != len(fitted):
        raise ValueError(f"expected {len(fitted)} class names, got {len(labels)}")
    col = F.col(prediction) if isinstance(prediction, str) else prediction
    names = F.array(*[F.lit(x) for x in (labels if labels is not None else fitted)])
    return F.try_element_at(names, col + 1)


def save(model: PipelineModel, path: str, overwrite: bool = False) -> None:
    """Write the whole pipeline to ``path``; an existing model is kept
    (and an error raised) unless ``overwrite`` is asked for."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def is_saved(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a whole model: the decoder is written last."""
    return path_exists(spark, f"{path}/stages/*_IndexToString_*/metadata/_SUCCESS")


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
