"""Retraining jobs against brute force: one Spark ML fit per round."""

import math

from pyspark.sql import functions as F

from moodtally.operators import corpus as C
from moodtally.operators import metrics as M
from moodtally.operators import naive_bayes as NB
from moodtally.plans import training


def refit_each_round(spark, folder):
    base = training.split_corpus(spark, folder)
    added = C.assign_split(
        training.clean_additions(spark, folder).withColumn("day", F.to_date("labelled_at")),
        "tweet_id", 100, 80,
    )
    test = base.where("split = 'test'")
    days = [r.day for r in added.select("day").distinct().orderBy("day").collect()]
    out = []
    for i, day in enumerate([None] + days):
        data = base if day is None else base.unionByName(
            added.where(F.col("day") <= F.lit(day)).drop("labelled_at", "day")
        )
        fitted = training.fit_model(data)
        f1 = M.weighted_f1(NB.score(fitted.model, test)).first().weighted_f1
        n_train = data.where("split = 'train'").count()
        out.append((i, day, n_train, len(NB.model_vocabulary(fitted.model)), f1))
    return out


def test_incremental_rounds_equal_separate_fits(spark, sf0001):
    fast = [tuple(r) for r in training.incremental_retrain_rounds(spark, sf0001).orderBy("round").collect()]
    slow = refit_each_round(spark, sf0001)
    assert len(fast) == len(slow) > 1
    for a, b in zip(fast, slow):
        assert a[:4] == b[:4]
        assert math.isclose(a[4], b[4], rel_tol=1e-12)


def test_retrain_equals_training_on_the_union(spark, sf0001):
    retrained = training.retrain_with_additions(spark, sf0001).first()
    union = training.combined_corpus(spark, sf0001)
    assert retrained.n_clean == union.count()
    assert retrained.n_train == union.where("split = 'train'").count()
    fitted = training.fit_model(union)
    assert retrained.labels == fitted.labels
    assert retrained.vocabulary_size == len(NB.model_vocabulary(fitted.model))


def test_the_better_model_is_in_use(spark, sf0001, scratch):
    from moodtally.plans import retraining

    better = retraining.promote_retrained_model(spark, sf0001, scratch).orderBy("model").collect()
    assert sum(r.in_use for r in better) == 1
    assert len({r.n_test for r in better}) == 1
    in_use = {r.model: r.in_use for r in better}
    assert in_use["candidate"] == (round(better[0].weighted_f1, 6) >= round(better[1].weighted_f1, 6))


def test_tallies_of_both_models_count_the_same_deliveries(spark, sf0001):
    from moodtally.plans import retraining, streams

    tallies = retraining.retally_after_retraining(spark, sf0001).collect()
    sums = {}
    for row in tallies:
        before, after = sums.get(row.key, (0, 0))
        sums[row.key] = (before + row.n_before, after + row.n_after)
    assert sums and all(before == after for before, after in sums.values())
    old = {(r.key, r.predicted_sentiment): r.n for r in streams.monitor_subscriptions(spark, sf0001).collect()}
    assert {(r.key, r.predicted_sentiment): r.n_before for r in tallies if r.n_before} == old


def test_tuning_agrees_with_a_fit_for_each_fold(spark, sf0001):
    from moodtally.operators import metrics as M
    from moodtally.operators import naive_bayes as NB
    from moodtally.plans import retraining, training

    found = retraining.tune_emotion_model(spark, sf0001, (1.0,), (2, 10_000)).orderBy("min_df").collect()
    train = training.split_corpus(spark, sf0001).where("split = 'train'")
    f1 = []
    for fold in range(5):
        model = NB.fit(train.where(f"bucket % 5 != {fold}"), min_df=2).model
        f1.append(M.weighted_f1(NB.score(model, train.where(f"bucket % 5 = {fold}"))).first().weighted_f1)
    assert abs(found[0].mean_f1 - sum(f1) / 5) < 1e-9
    # No term is in 10,000 rows: everything gets the most frequent label.
    assert found[1].mean_f1 < found[0].mean_f1
    assert [r.chosen for r in found] == [True, False]
    assert found[0].test_f1 is not None and found[1].test_f1 is None
