"""Subscriptions to phrases: posts that hold all words of a query's part, not just any one.

Each phrase is filed under its rarest word, so a post is compared only with
phrases whose rarest word it has, however common their other words are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtally.functions.text import tokenize
from moodtally.operators.joins import broadcast_if_small


def phrase_index(subscriptions: DataFrame, common: list[str]) -> DataFrame:
    """Rows ``term, key, words``: a phrase of a key, as typed, and its rarest word.

    Commas separate the phrases of a query; those without words are left out.
    ``common`` lists the known words from the most frequent one on, such as a
    model's vocabulary; all others are taken for rarer.
    """
    parts = subscriptions.select("key", F.explode(F.split("query", ",")).alias("part"))
    phrases = parts.select("key", tokenize("part").alias("words")).where(F.size("words") > 0).distinct()
    ranks = subscriptions.sparkSession.createDataFrame(list(enumerate(common)), "rank int, term string")
    words = phrases.select("key", "words", F.explode("words").alias("term")).join(F.broadcast(ranks), "term", "left")
    rarest = F.max_by("term", F.struct(F.coalesce("rank", F.lit(len(common))), "term"))
    return broadcast_if_small(words.groupBy("key", "words").agg(rarest.alias("term")))


def match_phrases(posts: DataFrame, index: DataFrame, keep: list[str], tokens: str = "tokens") -> DataFrame:
    """Each post row with each key that it matches, once: ``key``, the columns ``keep`` and ``is_phrase``.

    ``is_phrase`` tells whether the words of one of the key's phrases follow
    each other directly.  Only ``keep`` and the keys are shuffled, not the texts.
    """
    rows = posts.select(*keep, F.col(tokens).alias("_tokens"), F.monotonically_increasing_id().alias("_row"))
    found = rows.withColumn("term", F.explode(F.array_distinct("_tokens"))).join(index, "term")
    found = found.where(F.size(F.array_except("words", "_tokens")) == 0)
    # Tokens hold no spaces, so spaces mark where each one starts and ends.
    line = lambda words: F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    found = found.select("_row", "key", *keep, F.contains(line("_tokens"), line("words")).alias("is_phrase"))
    return found.groupBy("_row", "key", *keep).agg(F.max("is_phrase").alias("is_phrase")).drop("_row")
