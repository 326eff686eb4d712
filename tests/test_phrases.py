"""Phrases match posts that hold all their words."""

from moodtally.functions.text import tokenize
from moodtally.operators.phrases import match_phrases, phrase_index

REQUESTS = [("a", "big storm, rain"), ("a", "Storm"), ("b", "#Big storm,, !"), ("c", None), ("c", ""), ("d", "so so big"), ("e", "the big")]
POSTS = ["Storm, so big", "#Big storm", "big", "RAIN", None, "", "so so big", "the storm the big one"]


def test_every_post_meets_each_key_once(spark):
    requests = spark.createDataFrame(REQUESTS, "key string, query string")
    posts = spark.createDataFrame([(i, p) for i, p in enumerate(POSTS)], "id int, text string")
    index = phrase_index(requests, ["the", "big"])
    found = match_phrases(posts.withColumn("tokens", tokenize("text")), index, ["id"])
    assert {(r.key, r.id, r.is_phrase) for r in found.collect()} == {
        ("a", 0, True), ("a", 1, True), ("a", 3, True), ("a", 7, True),
        ("b", 0, False), ("b", 1, True), ("b", 7, False),
        ("d", 0, False), ("d", 6, True),
        ("e", 7, True),
    }
    assert found.count() == 10


def test_phrases_are_filed_under_their_rarest_word(spark):
    requests = spark.createDataFrame([("k", "the big storm, big the, the")], "key string, query string")
    found = {(r.term, " ".join(r.words)) for r in phrase_index(requests, ["the", "big"]).collect()}
    assert found == {("storm", "the big storm"), ("big", "big the"), ("the", "the")}
