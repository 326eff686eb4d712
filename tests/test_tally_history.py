"""A store that keeps its history, on rows made up for the tests."""

import pytest

from moodtally.sources import tally_history, versions

SESSION = "session_id bigint, ended_at int"
COUNT = "session_id bigint, key string, sentiment string, n bigint"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def counts(spark):
    return spark.createDataFrame([(7, "a", "love", 2), (7, "a", "love", 1), (5, "a", "love", 10), (5, "b", "hate", 4), (8, "c", "fun", 1)], COUNT)


def test_every_version_stays_readable(spark, scratch, counts):
    tally_history.write_base(spark, scratch, spark.createDataFrame([("a", "love", 100), ("z", "fun", None)], "key string, sentiment string, n bigint"))
    first = spark.createDataFrame([(7, 1)], SESSION)
    every = spark.createDataFrame([(7, 1), (6, 3), (5, 3)], SESSION)
    assert tally_history.fold(spark, scratch, first, counts) == 1
    assert tally_history.fold(spark, scratch, every, counts) == 3  # 7 is there; 6 has no counts
    assert tally_history.fold(spark, scratch, every, counts) == 3

    expected = {
        0: [("a", "love", 100), ("z", "fun", 0)],
        1: [("a", "love", 103), ("z", "fun", 0)],
        2: [("a", "love", 113), ("b", "hate", 4), ("z", "fun", 0)],
    }
    expected[3] = expected[None] = expected[2]
    for _ in range(2):
        for version, table in expected.items():
            assert rows(tally_history.read(spark, scratch, version)) == table
        tally_history.compact(spark, scratch)
    assert rows(tally_history.changes(spark, scratch)) == [
        (1, 7, "a", "love", 3, 103), (2, 5, "a", "love", 10, 113), (2, 5, "b", "hate", 4, 4)
    ]


def test_folds_at_the_same_time_lose_nothing(spark, scratch, counts, monkeypatch):
    tally_history.write_base(spark, scratch, spark.createDataFrame([], "key string, sentiment string, n bigint"))
    announce, others = versions.announce, [spark.createDataFrame([(8, 9)], SESSION)]

    def late(spark, root, number, version):
        if others:
            tally_history.fold(spark, scratch, others.pop(), counts)
        announce(spark, root, number, version)

    monkeypatch.setattr(versions, "announce", late)
    assert tally_history.fold(spark, scratch, spark.createDataFrame([(7, 1), (5, 2)], SESSION), counts) == 3
    assert rows(tally_history.read(spark, scratch)) == [("a", "love", 13), ("b", "hate", 4), ("c", "fun", 1)]
