"""Kept training counts give the model that a full fit gives."""

import datetime as dt

import pytest

from moodtally.operators import corpus as C
from moodtally.operators import naive_bayes as NB
from moodtally.sources import models, training_counts

CORPUS = [
    (1, "fun", "sun and sea"), (2, "worry", "rain again"), (3, "fun", "sea sea sun"), (4, "worry", "rain and storm"),
    (4, "fun", "rain and storm"), (5, "love", "sun"), (6, "worry", "storm"), (7, "fun", "sun sea"), (8, "worry", ""),
]
LATER = [
    (1, "worry", "sun and sea", 2), (1, "love", "sun and sea", 1), (4, "love", "rain and storm", 3),
    (4, "love", "rain and storm", 3), (9, "fun", "rain sun", 1), (5, "fun", "sun", 2), (9, "worry", "rain sun", 1),
]
COUNTING = [(2, "worry", "rain again"), (3, "fun", "sea sea sun"), (6, "worry", "storm"), (7, "fun", "sun sea"),
            (8, "worry", ""), (1, "worry", "sun and sea"), (4, "love", "rain and storm"), (4, "love", "rain and storm"),
            (9, "fun", "rain sun"), (5, "fun", "sun"), (9, "worry", "rain sun")]


def _corpus(spark, rows):
    return C.assign_split(spark.createDataFrame(rows, "tweet_id bigint, sentiment string, content string"))


def _later(spark, rows):
    rows = [(i, s, c, dt.datetime(2024, 1, day)) for i, s, c, day in rows]
    return C.assign_split(spark.createDataFrame(rows, "tweet_id bigint, sentiment string, content string, labelled_at timestamp"))


def _weights(model):
    nb = NB.nb_stage(model)
    return NB.model_labels(model), NB.model_vocabulary(model), nb.pi.toArray().tolist(), nb.theta.toArray().ravel().tolist()


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 1, 0], [1, 0, 2, 1, 0]])
def test_portions_in_any_order_give_the_model_of_the_rows_that_count(spark, scratch, order):
    portions = [_corpus(spark, CORPUS), _later(spark, LATER[:3]), _later(spark, LATER[3:])]
    # Row 4 is labelled twice at the same time, once in each portion.
    taken = [training_counts.take(spark, scratch, f"p{i}", portions[i]) for i in order]
    assert taken == [i not in order[:k] for k, i in enumerate(order)]

    full = NB.fit(_corpus(spark, COUNTING).where("split = 'train'"), min_df=1).model
    kept = training_counts.fit(spark, scratch, min_df=1)
    for found, expected in zip(_weights(kept), _weights(full)):
        assert found == (expected if isinstance(expected[0], str) else pytest.approx(expected))
    sizes = training_counts.label_counts(spark, scratch).groupBy().sum("n_taken", "n").first()
    assert tuple(sizes) == (len(CORPUS) + len(LATER), len(COUNTING))
    expected = _corpus(spark, COUNTING).where("split = 'test'").select("tweet_id", "sentiment").collect()
    assert sorted(training_counts.test_rows(spark, scratch).select("tweet_id", "sentiment").collect()) == sorted(expected)


def test_each_fit_keeps_the_models_before_it(spark, scratch):
    training_counts.take(spark, scratch, "corpus", _corpus(spark, CORPUS))
    training_counts.fit(spark, scratch, min_df=1)
    first = models.current(spark, f"{scratch}/models")
    training_counts.take(spark, scratch, "later", _later(spark, LATER))
    training_counts.fit(spark, scratch, min_df=1)
    assert models.current(spark, f"{scratch}/models") != first
    assert NB.is_saved(spark, first)
