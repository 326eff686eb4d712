"""Hard negatives against a comparison of all vectors."""

import numpy as np
import pytest

from moodtally.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, x string, tile string"


def by_hand(rows, every=5):
    ids = np.array([i for i, _, _ in rows])
    x = np.floor(256 * np.array([v for _, v, _ in rows]))
    labels = np.array([label for *_, label in rows])
    out = []
    for a in np.flatnonzero(ids % every == 0):
        score = (x @ x[a]).astype(int)
        order = np.lexsort((ids, -score))
        positives = [i for i in order if labels[i] == labels[a] and i != a][:5]
        negatives = [i for i in order if labels[i] != labels[a]]
        for p in positives:
            fitting = [n for n in negatives if 50 * score[p] <= 100 * score[n] <= 95 * score[p]][:3]
            out += [(ids[a], ids[p], k + 1, ids[n], score[p], score[n]) for k, n in enumerate(fitting)]
    return sorted(out)


@pytest.mark.parametrize(("leaf", "values"), [(128, 1 << 19), (4, 800)])
def test_equal_to_comparing_all(spark, monkeypatch, leaf, values):
    monkeypatch.setattr(hard_negatives, "LEAF", leaf)
    monkeypatch.setattr(hard_negatives, "TILE_VALUES", values)
    random = np.random.default_rng(7)
    vectors = random.normal(size=(260, 8)) + 0.7
    vectors[40:90] = vectors[40]  # copies and ties
    rows = [(i, v.tolist(), int(random.integers(0, 3))) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (905, [1.0, None] * 4, 1), (910, [float("nan")] * 8, 1), (915, [1.0] * 8, None), (None, [1.0] * 8, 1), (920, [], 1)]
    table = spark.createDataFrame([(*r, "a", "b") for r in rows + odd + rows[:9]], SCHEMA)
    got = hard_negatives.mine_hard_negatives(table, "vec_id % 5 = 0")
    assert sorted(map(tuple, got.collect())) == by_hand(rows)


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 1.0], 1, "", ""), (1, [1.0], 1, "", ""), (2, [0.6, 0.0], 2, "", "")], SCHEMA)
    got = hard_negatives.mine_hard_negatives(table, "vec_id = 0").collect()
    assert list(map(tuple, got)) == [(0, 1, 1, 2, 256 * 256, 153 * 256)]
    assert hard_negatives.mine_hard_negatives(table, "vec_id = 7").count() == 0
    assert hard_negatives.mine_hard_negatives(table.limit(0), "vec_id = 0").count() == 0
