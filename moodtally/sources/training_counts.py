"""Training counts that are kept, so that new labels don't need a new count of the old ones.

Labelled posts come in portions.  A post's latest labels count: those of its
rows with the greatest ``labelled_at``, repeats included.  Rows without
``labelled_at`` are older than all others.  Layout under ``root``::

    rows/taken_as=<id>/part=<0 to 9>              the rows of one portion
    labels/taken_as=<id>, terms/taken_as=<id>     what it adds to the counts, or takes from them
    _published/<number>                           names the id of each portion taken
    models/                                       the register of models fitted from the counts

Taking a portion reads only the earlier rows of its own posts, from the parts
that these fall into.  Portions can come in any order, and one that is taken
again, such as after a failure, changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtally.functions.text import tokenize
from moodtally.operators import features as FE
from moodtally.operators import naive_bayes as NB
from moodtally.operators.joins import broadcast_if_small
from moodtally.sources import models, versions

ROWS = "tweet_id bigint, sentiment string, content string, labelled bigint, split string, part int"
LABELS = "portion string, split string, sentiment string, n_taken bigint, n bigint"
TERMS = "sentiment string, term string, total_count bigint, doc_count bigint"

NEVER = -(2**63)


def _read(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """The table ``name`` of all portions taken."""
    ids = [path.rsplit("/", 1)[1] for _, path in versions.published(spark, root)]
    if not ids:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, taken_as string").parquet(f"{root}/{name}")
    return rows.where(F.col("taken_as").isin(ids)).drop("taken_as")


def _latest(rows: DataFrame) -> DataFrame:
    """The rows that count.  Only ids with labels of different times, which are few, are joined."""
    times = rows.groupBy("tweet_id").agg(F.min("labelled").alias("first"), F.max("labelled").alias("last"))
    changed = broadcast_if_small(times.where("first < last").select("tweet_id", "last"))
    return rows.join(changed, "tweet_id", "left").where("last is null or labelled = last").select(*rows.columns)


def _write_changes(spark: SparkSession, root: str, taken_as: str, portion: str) -> None:
    """Write how the rows of ``taken_as`` change the counts; a second attempt replaces the first."""
    new = spark.read.schema(ROWS).parquet(f"{root}/rows/taken_as={taken_as}")
    parts = [r.part for r in new.select("part").distinct().collect()]  # at most ten
    ids = broadcast_if_small(new.select("tweet_id").distinct())
    old = _read(spark, root, "rows", ROWS).where(F.col("part").isin(parts)).join(ids, "tweet_id", "left_semi").select(*new.columns)
    before = _latest(old).withColumn("weight", F.lit(-1))
    changes = before.unionByName(_latest(old.unionByName(new)).withColumn("weight", F.lit(1))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        taken = new.withColumn("weight", F.lit(0)).withColumn("taken", F.lit(1))
        labels = changes.withColumn("taken", F.lit(0)).unionByName(taken).groupBy(F.lit(portion).alias("portion"), "split", "sentiment")
        labels = labels.agg(F.sum("taken").alias("n_taken"), F.sum("weight").cast("bigint").alias("n"))
        labels.coalesce(1).write.mode("overwrite").parquet(f"{root}/labels/taken_as={taken_as}")
        train = changes.where("split = 'train'").select("sentiment", "weight", tokenize("content").alias("words"))
        terms = FE.term_stats(train, "words", ("sentiment", "weight")).groupBy("sentiment", "term")
        sums = [F.sum(F.col(c) * F.col("weight")).alias(c) for c in ("total_count", "doc_count")]
        changed = terms.agg(*sums).where("total_count != 0 or doc_count != 0")
        changed.write.mode("overwrite").parquet(f"{root}/terms/taken_as={taken_as}")
    finally:
        changes.unpersist()


def take(spark: SparkSession, root: str, portion: str, rows: DataFrame) -> bool:
    """Add the clean labelled ``rows`` to the counts; False if ``portion`` was taken before.

    ``rows`` has ``tweet_id, sentiment, content``, the ``bucket`` and ``split``
    of ``corpus.assign_split`` and, for later labels, ``labelled_at``.
    """
    labelled = F.coalesce(F.unix_micros("labelled_at"), F.lit(NEVER)) if "labelled_at" in rows.columns else F.lit(NEVER)
    taken_as = uuid.uuid4().hex
    kept = rows.select("tweet_id", "sentiment", "content", labelled.alias("labelled"), "split", F.floor(F.col("bucket") / 10).cast("int").alias("part"))
    # Adaptive execution splits large parts and joins small ones.
    kept.hint("rebalance", "part").write.partitionBy("part").parquet(f"{root}/rows/taken_as={taken_as}")
    for _ in range(versions.MERGE_ATTEMPTS):
        number, _ = versions.newest(spark, root)
        if not _read(spark, root, "labels", LABELS).where(F.col("portion") == portion).isEmpty():
            return False
        _write_changes(spark, root, taken_as, portion)
        try:
            versions.announce(spark, root, number + 1, taken_as)
            return True
        except versions.VersionConflict:
            continue
    raise versions.VersionConflict(f"{root} changed during each of {versions.MERGE_ATTEMPTS} portions")


def label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per ``split, sentiment``: the rows taken, ``n_taken``, and those of them that count, ``n``."""
    rows = _read(spark, root, "labels", LABELS).groupBy("split", "sentiment")
    return rows.agg(F.sum("n_taken").alias("n_taken"), F.sum("n").alias("n"))


def test_rows(spark: SparkSession, root: str) -> DataFrame:
    """The test rows that count."""
    return _latest(_read(spark, root, "rows", ROWS).where("split = 'test'"))


def fit(spark: SparkSession, root: str, vocab_size: int = 10000, min_df: int = 5, smoothing: float = 1.0) -> PipelineModel:
    """Fit a model from the counts alone and put it to use in the register ``root``/models."""
    terms = _read(spark, root, "terms", TERMS).groupBy("sentiment", "term")
    terms = terms.agg(F.sum("total_count").alias("total_count"), F.sum("doc_count").alias("doc_count"))
    train = label_counts(spark, root).where("split = 'train'")
    model = NB.fit_counts(train, terms, vocab_size, min_df, smoothing)
    models.publish(spark, f"{root}/models", model)
    return model
