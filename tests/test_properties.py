"""Laws that hold for any input: generated text, partition counts, merges."""

import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import RegexTokenizer
from pyspark.sql import functions as F

from moodtally.functions.text import tokenize
from moodtally.operators import tally as TL
from moodtally.plans import feed, streams, training

# Generated text: ASCII, accented Latin letters, digits, punctuation, emoji,
# tabs, carriage returns and line feeds.
ALPHABET = string.ascii_letters + string.digits + string.punctuation + " \t\r\n" + "éüñçÉÜ😀🔥’"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=60), min_size=1, max_size=20))
def test_tokenizer_agrees_with_regex_tokenizer(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    ml = RegexTokenizer(inputCol="text", outputCol="ml", pattern="\\W", toLowercase=True)
    for row in ml.transform(df).select("ml", tokenize("text").alias("ours")).collect():
        assert row.ml == row.ours


counts = st.lists(
    st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.sampled_from(["love", "hate", "fun"]), st.integers(0, 10**9)),
    max_size=8,
)


@settings(max_examples=15, deadline=None)
@given(counts, counts, counts)
def test_tally_merge_is_associative_and_commutative(spark, a, b, c):
    schema = "key string, sentiment string, n long"
    da, db, dc = (spark.createDataFrame(x, schema) for x in (a, b, c))
    left = sorted(TL.merge_tallies(TL.merge_tallies(da, db), dc).collect())
    right = sorted(TL.merge_tallies(dc, TL.merge_tallies(db, da)).collect())
    assert left == right
    assert sum(r.n for r in left) == sum(x[2] for x in a + b + c)


def test_sliding_windows_count_each_line_twice(spark, sf001):
    from moodtally.sources.tables import read_table

    windows = streams.line_window_counts(spark, sf001)
    lines = read_table(spark, sf001, "relay_lines")
    assert windows.agg(F.sum("n")).first()[0] == 2 * lines.count()
    per_class = streams.tumbling_batch_counts(spark, sf001).agg(F.sum("n")).first()[0]
    assert per_class == lines.count()


PARTITION_FREE = [
    (training, "fit_vocabulary"),
    (training, "index_labels"),
    (training, "weighted_f1"),
    (feed, "key_daily_sentiment"),
    (feed, "oov_rate_by_day"),
    (feed, "user_directory_upsert"),
    (feed, "approx_content_length_quantiles"),
]


def test_results_do_not_depend_on_partition_count(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([sorted(getattr(m, name)(spark, sf001).collect()) for m, name in PARTITION_FREE])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


WORDS = ["rain", "Rain", "#rain", "rainy", "spark", "SPARK!", "café", "sun", "and", "x_y", "a1"]
phrases = st.lists(st.sampled_from(WORDS + [" ", ", ", "&&", "\t"]), max_size=8).map("".join)


@settings(max_examples=20, deadline=None)
@given(
    st.lists(st.one_of(st.none(), phrases), min_size=1, max_size=12),
    st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3", "k4"]), st.one_of(st.none(), phrases)), min_size=1, max_size=6),
)
def test_routing_matches_brute_force(spark, posts, subs):
    import re

    from moodtally.operators import posts as P

    def toks(text):
        return set(re.findall(r"[a-z0-9_]+", (text or "").lower()))

    post_df = spark.createDataFrame(list(enumerate(posts)), "status_id long, content string")
    sub_df = spark.createDataFrame(subs, "key string, query string")
    got = sorted((r.status_id, r.key) for r in P.track_keywords(post_df, P.subscription_terms(sub_df)).collect())
    terms = {}
    for key, query in subs:
        terms.setdefault(key, set()).update(toks(query))
    want = sorted((i, k) for i, text in enumerate(posts) for k, t in terms.items() if toks(text) & t)
    assert got == want
