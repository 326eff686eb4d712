"""The interval of a gain in F1, against resampling the rows themselves."""

import numpy as np
import pytest

from moodtally.operators import metrics as M
from moodtally.plans import retraining

CLASSES = np.array(["fun", "love", "worry", "hate"])


def _scored(spark, n, right_before, right_after):
    random = np.random.default_rng(7)
    true = random.choice(CLASSES[:3], n, p=[0.6, 0.3, 0.1])
    said = [np.where(random.random(n) < right, true, random.choice(CLASSES, n)) for right in (right_before, right_after)]
    rows = [tuple(map(str, row)) for row in zip(true, *said)]
    return rows, spark.createDataFrame(rows, "sentiment string, before string, after string")


def _f1(true, said):
    total = 0.0
    for name in set(true):
        both, support, found = np.sum((true == name) & (said == name)), np.sum(true == name), np.sum(said == name)
        precision, recall = both / max(found, 1), both / support
        total += support * (2 * precision * recall / (precision + recall) if both else 0.0)
    return total / len(true)


@pytest.mark.parametrize("right", [(0.5, 0.6), (0.5, 0.5)])
def test_bounds_equal_those_of_resampled_rows(spark, right):
    rows, scored = _scored(spark, 1000, *right)
    n, before, after, low, high = M.f1_gain(scored)
    true, old, new = (np.array(column) for column in zip(*rows))
    assert n == 1000
    assert (before, after) == pytest.approx((_f1(true, old), _f1(true, new)))
    assert before == pytest.approx(M.weighted_f1(scored, pred_col="before").first().weighted_f1)
    random = np.random.default_rng(1)
    draws = [random.integers(0, n, n) for _ in range(3000)]
    expected = np.quantile([_f1(true[d], new[d]) - _f1(true[d], old[d]) for d in draws], [0.025, 0.975])
    assert [low, high] == pytest.approx(list(expected), abs=0.1 * (expected[1] - expected[0]))


def test_equal_predictions_gain_nothing(spark):
    _, scored = _scored(spark, 50, 0.5, 0.5)
    assert M.f1_gain(scored.drop("after").selectExpr("*", "before AS after"))[3:] == (0.0, 0.0)
    assert M.f1_gain(scored.limit(0)) == (0, None, None, None, None)


def test_same_figures_as_the_promotion(spark, sf001):
    found = retraining.promotion_significance(spark, sf001).first()
    models = {r.model: r for r in retraining.promote_retrained_model(spark, sf001).collect()}
    assert found.n_test == models["current"].n_test
    assert found.f1_current == pytest.approx(models["current"].weighted_f1)
    assert found.f1_candidate == pytest.approx(models["candidate"].weighted_f1)
    assert found.low <= found.f1_candidate - found.f1_current <= found.high
    assert found.significant == (found.low > 0 or found.high < 0)
