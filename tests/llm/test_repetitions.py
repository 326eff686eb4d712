"""Runs of repeated words against a search through all periods."""

import random

import pytest

from moodtally.llm import repetitions


def runs_by_hand(words, least):
    """Every run, found by comparing the words with themselves at each distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("tests", [7, repetitions.TESTS])
def test_runs_of_random_words(monkeypatch, tests):
    monkeypatch.setattr(repetitions, "TESTS", tests)
    pick = random.Random(4)
    for _ in range(150):
        texts = []
        for _ in range(3):
            words = [b"%d" % pick.randrange(pick.choice([1, 2, 4])) for _ in range(pick.randrange(50))]
            texts.append((words[: pick.randrange(1, 7)] * 12 + words)[:60] if pick.random() < 0.4 else words)
        for words, (runs, text) in zip(texts, repetitions._collapsed(texts, 5)):
            expected = runs_by_hand(words, 5)
            assert list(map(tuple, runs.tolist())) == expected
            gone = {i for start, length, period in expected for i in range(start + period, start + length)}
            assert text == b" ".join(w for i, w in enumerate(words) if i not in gone)


def test_odd_texts_and_columns(spark):
    said = "buy it now " * 6
    rows = [(1, f"so\t{said}\nor not"), (1, f"so\t{said}\nor not"), (2, None), (3, " \n"), (4, "a " * 11), (5, "a " * 12), (None, "x y z"), (6, "long " * 300_000)]
    table = spark.createDataFrame([(*r, 7, "mine") for r in rows], "doc_id long, text string, runs int, repetitions string")
    got = repetitions.collapse_repetitions(table)
    assert got.columns == ["doc_id", "text", "repetitions", "runs", "collapsed"]
    found = sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in got.collect())
    repeated = (1, [(1, 18, 3)], "so buy it now or not")
    assert found == [
        (0, [], "x y z"), repeated, repeated, (2, [], ""), (3, [], ""), (4, [], " ".join("a" * 11)), (5, [(0, 12, 1)], "a"),
        (6, [(0, 300_000, 1)], "long"),
    ]
    assert repetitions.collapse_repetitions(table.limit(0)).count() == 0
