"""Counting posts by term sets instead of by key, on posts and keys made up for these tests."""

import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from moodtally.operators import posts as P
from moodtally.plans import feed


def test_counts_by_term_sets_equal_counts_by_key(spark):
    pick, words = random.Random(3), [f"w{i}" for i in range(12)]
    posts = [(" ".join(pick.choices(words, k=pick.randrange(6))), pick.choice("ab")) for _ in range(200)]
    # The last keys have more terms than are split into subsets, or none.
    keys = [(f"k{i}", " ".join(pick.sample(words, 1 + i % 5))) for i in range(60)] + [("long", " ".join(words[:9])), ("none", "?")]
    posts = spark.createDataFrame(posts, "content string, kind string")
    terms = P.subscription_terms(spark.createDataFrame(keys, "key string, query string"))
    count = lambda rows: rows.groupBy("key", "kind").agg(F.count("*").alias("n"))
    sets = P.term_sets(terms)
    got = sorted(sets.per_key(count(P.route(posts, sets.index))).collect())
    assert got == sorted(count(P.route(posts, P.term_index(terms))).collect())
    assert {r.key for r in got} == {k for k, _ in keys} - {"none"}


def test_a_post_meets_no_more_term_sets_when_more_keys_ask_for_them(spark):
    posts = spark.createDataFrame([("rain and snow",)], "content string")
    for n in (2, 300):
        keys = spark.createDataFrame([(f"k{i}", "snow rain") for i in range(n)], "key string, query string")
        sets = P.term_sets(P.subscription_terms(keys))
        routed = P.route(posts, sets.index)
        assert sorted(r.key for r in routed.collect()) == ["rain", "rain snow", "snow"]
        assert sets.per_key(routed.groupBy("key").agg(F.count("*").alias("n"))).where("n = 1").count() == n


def test_a_post_looks_up_few_sets_in_vain(spark):
    words = [f"w{i:02}" for i in range(12)]
    queries = [(" ".join(three),) * 2 for three in itertools.combinations(words, 3)]
    sets = P.term_sets(P.subscription_terms(spark.createDataFrame(queries, "key string, query string")))
    met = sets.index.rows.groupBy("lookup").count()
    # Each of the 220 sets of three stands under one of 66 pairs, beside the pair itself.
    assert met.agg(F.max("count")).first()[0] <= 11
    assert sets.index.rows.count() == 12 + 66 + 220


def test_few_words_can_be_first_of_a_query_and_none_is_missed(spark):
    pick, terms, k = random.Random(5), "abcd", 3
    # Words are met once or more in posts with some of the terms; rare ones are many.
    posts = [(pick.sample(terms, pick.randrange(1, 4)), f"w{int(pick.paretovariate(0.7)) % 200}") for _ in range(2000)]
    drive = lambda asked: Counter(w for has, w in posts if set(has) & set(asked))
    drives = [(t, "joy", w, float(n)) for t in terms for w, n in drive(t).items()]
    asked = [("".join(q), list(q)) for n in (1, 2, 3) for q in itertools.combinations(terms, n)]
    found = feed._possible_drivers(
        spark.createDataFrame(drives, "key string, predicted_sentiment string, term string, drive double"),
        spark.createDataFrame(asked, "asked string, terms array<string>"), k,
    ).collect()
    for name, query in asked:
        kept = {r.term for r in found if r.asked == name}
        every = drive(query)
        assert {w for w, n in every.items() if n >= sorted(every.values())[-k]} <= kept
        assert len(kept) < len(every) / 2
