"""Batch jobs over the status feed, subscriptions and stored tallies.

Every function takes ``(spark, data_dir)`` and returns a DataFrame.  Posts
are routed to keys with a size-checked broadcast join of subscription terms
and scored with the saved model, both map-side on each delivery; per-status
results keep the values of a status's first delivery (smallest received_at)
through narrow aggregations, and every aggregation is partial before its
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodtally.functions.text import tokenize
from moodtally.operators import authors as A
from moodtally.operators import naive_bayes as NB
from moodtally.operators import posts as P
from moodtally.operators import sketches as SK
from moodtally.operators import tally as TL
from moodtally.operators.joins import broadcast_if_small, is_small
from moodtally.plans import training
from moodtally.session import run_dir, write_table
from moodtally.sources.kept_tables import upsert_authors, upsert_subscriptions
from moodtally.sources.tables import read_table

LATE_AFTER_SECONDS = 60


def statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "statuses")


def subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscriptions")


def tally_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tally_store")


# ---------------------------------------------------------------- posts
#
# Every delivery of a status carries the same text, so token work, routing
# and scoring run map-side on each delivery and only narrow keys (status id,
# key, class index) are shuffled to count each status once.  Post text is
# never shuffled, except where a per-status token count needs it.


def flatten_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery as a flat post (author id as text, cleaned full text)."""
    return P.flatten_statuses(statuses(spark, data_dir))


def status_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries that cannot be scored or carry inconsistent times or
    authors, written to a quarantine table with the first failing reason."""
    return write_table(spark, P.status_problems(statuses(spark, data_dir)), "quarantine/statuses")


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery flattened, with the numeric author id."""
    return flatten_statuses(spark, data_dir).withColumn("author_id", F.col("user_id").cast("bigint"))


def subscription_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscription key: the sorted distinct tokens of its queries."""
    return P.subscription_terms(subscriptions(spark, data_dir))


def latest_subscription_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current query per key after merging all requests into a table keyed by
    subscription key."""
    return upsert_subscriptions(spark, run_dir(spark, "subscriptions-current"), subscriptions(spark, data_dir))


def _routed(spark: SparkSession, data_dir: str, posts: DataFrame) -> DataFrame:
    return P.track_keywords(posts, subscription_terms(spark, data_dir))


def _routed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = deliveries(spark, data_dir).select("status_id", "created_at", "author_id", "content")
    return _routed(spark, data_dir, posts)


def track_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (status, key) pairs whose key terms occur among the tokens."""
    return _routed_deliveries(spark, data_dir).select("status_id", "key").distinct()


def matched_posts_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts and authors per subscription key (0 for no match)."""
    pairs = _routed_deliveries(spark, data_dir).select("key", "status_id", "author_id").distinct()
    per_key = pairs.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.countDistinct("author_id").alias("n_authors"),
    )
    keys = subscriptions(spark, data_dir).select("key").distinct()
    # One row per matched key at most, so per_key is bounded by the checked key count.
    counts = F.broadcast(per_key) if is_small(keys) else per_key
    return keys.join(counts, "key", "left").select(
        "key",
        F.coalesce("n_posts", F.lit(0)).cast("bigint").alias("n_posts"),
        F.coalesce("n_authors", F.lit(0)).cast("bigint").alias("n_authors"),
    )


def subscription_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting day: distinct statuses, those matched by at least one key,
    their share, and the number of (status, key) matches.

    Posts meet term sets, each of which stands for a number of keys, so no row
    is made per match.  The join of the two counts per day is on at most one row
    per day.
    """
    posts = deliveries(spark, data_dir).select("status_id", P.utc_date("created_at").alias("post_date"), "content")
    per_day = posts.groupBy("post_date").agg(F.countDistinct("status_id").alias("n_posts"))
    sets = P.term_sets(subscription_terms(spark, data_dir))
    words = posts.select("status_id", "post_date", F.explode(P.subscribed_words(tokenize("content"), sets.index)).alias("term"))
    # The subscribed words of a status, whichever of its deliveries has them.
    found = words.groupBy("status_id", "post_date").agg(F.array_sort(F.collect_set("term")).alias("words"))
    alike = found.groupBy("post_date", "words").agg(F.count(F.lit(1)).alias("n"))
    n_keys = sets.keys.groupBy(F.col("term_set").alias("key")).agg(F.sum("sign").alias("n_keys"))
    per_set = P.route(alike, sets.index, words_col="words").groupBy("post_date", "key").agg(F.sum("n").alias("n"))
    matches = per_set.join(n_keys, "key").groupBy("post_date").agg(F.sum(F.col("n") * F.col("n_keys")).alias("n_matches"))
    matched = alike.groupBy("post_date").agg(F.sum("n").alias("n_matched")).join(matches, "post_date")
    return per_day.join(matched, "post_date", "left").select(
        "post_date",
        "n_posts",
        F.coalesce("n_matched", F.lit(0)).cast("bigint").alias("n_matched"),
        (F.coalesce("n_matched", F.lit(0)) / F.col("n_posts")).alias("matched_share"),
        F.coalesce("n_matches", F.lit(0)).cast("bigint").alias("n_matches"),
    )


def top_authors_per_key(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per subscription key, the ``k`` authors with the most distinct matched
    statuses (rank 1..k, ties by user id).

    Counts per (key, author) aggregate partially before their shuffle; the
    per-key ranking keeps at most ``k`` rows per key and task before the
    next shuffle (window group limit), so a key matching a third of the feed
    never gathers all its authors in one task.
    """
    pairs = _routed_deliveries(spark, data_dir).select("key", "author_id", "status_id")
    counts = pairs.groupBy("key", F.col("author_id").alias("user_id")).agg(
        F.countDistinct("status_id").alias("n_posts")
    )
    order = Window.partitionBy("key").orderBy(F.desc("n_posts"), F.asc("user_id"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("key", F.col("rank").cast("int").alias("rank"), "user_id", "n_posts")


def key_hourly_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct matched statuses per key and UTC hour of posting."""
    pairs = _routed_deliveries(spark, data_dir)
    return pairs.groupBy("key", P.utc_floor("created_at", 3600).alias("hour_start")).agg(
        F.countDistinct("status_id").alias("n_posts")
    )


# ---------------------------------------------------------------- authors


def _author_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.directory_rows(statuses(spark, data_dir).select("status_id", "created_at", "user"))


def user_directory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per author: latest screen name, first/last post, posts, after
    merging the feed into an author table keyed by user id."""
    feed = statuses(spark, data_dir).select("status_id", "created_at", "user")
    table = upsert_authors(spark, run_dir(spark, "authors"), feed)
    return table.select("user_id", "screen_name", "first_seen", "last_seen", "n_posts")


def top_posting_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten authors with the most distinct statuses."""
    return A.top_authors(_author_directory(spark, data_dir), 10)


def late_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting day: deliveries, distinct statuses, late ones, worst delay."""
    delay = P.delay_seconds("received_at", "created_at")
    return (
        statuses(spark, data_dir)
        .select("status_id", P.utc_date("created_at").alias("post_date"), delay.alias("delay"))
        .groupBy("post_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("status_id").alias("n_distinct"),
            F.count(F.when(F.col("delay") > LATE_AFTER_SECONDS, 1)).alias("n_late"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


# ---------------------------------------------------------------- scoring


def scored_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per status: the class of its first delivery's text.

    Deliveries are scored where they are read; the per-status reduction
    keeps the values of the earliest delivery and shuffles only (status_id,
    author, received_at, class index, confidence).
    """
    model = training.load_or_train(spark, data_dir)
    posts = deliveries(spark, data_dir).select("status_id", "created_at", "received_at", "author_id", "content")
    scored = NB.score(model, posts, "content")
    first = F.col("received_at")
    per_status = scored.groupBy("status_id").agg(
        F.min_by("prediction", first).alias("prediction"),
        F.min_by("confidence", first).alias("confidence"),
        F.min_by("author_id", first).alias("author_id"),
        F.min("created_at").alias("created_at"),
    )
    return per_status.select(
        "status_id",
        "author_id",
        "created_at",
        "prediction",
        NB.decode("prediction", model).alias("predicted_sentiment"),
        "confidence",
    )


def score_all_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill: every distinct status classified once, written to a table."""
    path = run_dir(spark, "scored_statuses")
    scored_statuses(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path).select("status_id", "predicted_sentiment", "confidence")


def predicted_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery counted under its predicted class."""
    model = training.load_or_train(spark, data_dir)
    scored = NB.score(model, deliveries(spark, data_dir).select("content"), "content")
    counts = scored.groupBy("prediction").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(NB.decode("prediction", model).alias("predicted_sentiment"), "n")


def per_user_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author and class: distinct statuses and their share of the author's."""
    counts = (
        scored_statuses(spark, data_dir)
        .groupBy(F.col("author_id").alias("user_id"), "predicted_sentiment")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_user = Window.partitionBy("user_id")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(per_user))


def key_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, posting day and class: distinct matched statuses.

    Routed (status, key, day) pairs and per-status classes are both narrow;
    they meet in one join on status id.
    """
    pairs = (
        _routed_deliveries(spark, data_dir)
        .select("status_id", "key", P.utc_date("created_at").alias("post_date"))
        .distinct()
    )
    classes = scored_statuses(spark, data_dir).select("status_id", "predicted_sentiment")
    return pairs.join(classes, "status_id").groupBy("key", "post_date", "predicted_sentiment").agg(
        F.count(F.lit(1)).alias("n")
    )


def class_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting day and predicted class: distinct statuses, their share of
    the day, and the class's share of the cleaned training corpus.

    A class whose daily share moves far from its corpus share points at
    drift between the feed and the labelled data.
    """
    per_day = (
        scored_statuses(spark, data_dir)
        .groupBy(P.utc_date("created_at").alias("post_date"), "predicted_sentiment")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    corpus = training.corpus_class_distribution(spark, data_dir)
    corpus_share = corpus.select(
        F.col("sentiment").alias("predicted_sentiment"),
        (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("corpus_share"),
    )
    day = Window.partitionBy("post_date")
    # One row per allowed label at most: bounded by the allow-list.
    return per_day.join(F.broadcast(corpus_share), "predicted_sentiment", "left").select(
        "post_date",
        "predicted_sentiment",
        "n",
        (F.col("n") / F.sum("n").over(day)).alias("share"),
        "corpus_share",
    )


def oov_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting day: posts, tokens, tokens in the vocabulary, posts with none.

    Counted on each status's first delivery.  Tokens are marked known or not
    with a broadcast join of the vocabulary (bounded by its size parameter)
    and counted per delivery; partial aggregation reduces them to one narrow
    row per delivery before the shuffle, so no text moves.  Exact copies of a
    delivery (same status and arrival time) multiply both counts alike, and
    the known count is recovered from the token count of one copy.
    """
    vocab = training.fit_vocabulary(spark, data_dir).select(F.col("term").alias("known"))
    posts = deliveries(spark, data_dir).select(
        "status_id", "received_at", P.utc_date("created_at").alias("post_date"), tokenize("content").alias("tokens")
    )
    tokens = posts.select(
        "status_id", "received_at", "post_date",
        F.size("tokens").alias("n_tokens"), F.explode_outer("tokens").alias("token"),
    )
    # The vocabulary has at most VOCAB_SIZE rows by construction.
    marked = tokens.join(F.broadcast(vocab), F.col("token") == F.col("known"), "left")
    per_delivery = marked.groupBy("status_id", "received_at", "post_date").agg(
        F.max("n_tokens").alias("n_tokens"),
        F.count("token").alias("all_tokens"),
        F.count("known").alias("all_known"),
    )
    n_known = F.when(
        F.col("all_tokens") > 0, (F.col("all_known") * F.col("n_tokens") / F.col("all_tokens")).cast("bigint")
    ).otherwise(F.lit(0).cast("bigint"))
    first = F.col("received_at")
    per_post = per_delivery.withColumn("n_known", n_known).groupBy("status_id", "post_date").agg(
        F.min_by("n_tokens", first).alias("n_tokens"), F.min_by("n_known", first).alias("n_known")
    )
    return per_post.groupBy("post_date").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum("n_tokens").cast("bigint").alias("n_tokens"),
        F.sum("n_known").cast("bigint").alias("n_known"),
        F.when(F.sum("n_tokens") > 0, F.sum("n_known") / F.sum("n_tokens")).alias("known_share"),
        F.count(F.when(F.col("n_known") == 0, 1)).alias("n_no_known"),
    )


# ---------------------------------------------------------------- sketches


def approx_distinct_authors_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """HLL sketch of authors per key; re-deliveries add the same author."""
    sketches = SK.distinct_sketch(_routed_deliveries(spark, data_dir), ["key"], "author_id")
    return SK.sketch_estimate(sketches, ["key"], "n_authors_est")


def approx_content_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length quantiles per posting day of the statuses whose first delivery
    has text; lengths are computed map-side and de-duplicated narrowly."""
    lengths = deliveries(spark, data_dir).select(
        "status_id", "received_at", P.utc_date("created_at").alias("post_date"),
        F.char_length("content").alias("len"),
    )
    first = lengths.groupBy("status_id", "post_date").agg(F.min_by("len", "received_at").alias("len"))
    q = SK.length_quantiles(first.where(F.col("len").isNotNull()), "post_date", "len")
    return q.select(
        "post_date",
        "n_posts",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter tokens of the distinct statuses (each status once)."""
    posts = P.once_each(deliveries(spark, data_dir).select("status_id", "received_at", "content"))
    tokens = posts.select(F.explode(tokenize("content")).alias("term"), "weight")
    return SK.top_terms(tokens, "term", 20, F.sum("weight"))


def _possible_drivers(drives: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """``asked, predicted_sentiment, term``: all words that can be among the first ``k`` of a query, and few others.

    ``drives`` has the ``drive`` of words in the posts with one term (``key``).
    In the posts with any term of a query, a word's drive is at least that with
    each single term and at most their sum.  So ``k`` words reach the ``k``-th
    drive of the best term, and a word that does has its share of it with some term.
    """
    best = Window.partitionBy("key", "predicted_sentiment").orderBy(F.desc("drive"))
    kth = drives.withColumn("at", F.row_number().over(best)).where(F.col("at") <= k)
    kth = kth.groupBy("key", "predicted_sentiment").agg(F.when(F.count("*") == k, F.min("drive")).otherwise(0.0).alias("kth"))
    terms = asked.select("asked", F.size("terms").alias("n_terms"), F.explode("terms").alias("key"))
    reached = terms.join(kth, "key").groupBy("asked", "predicted_sentiment", "n_terms").agg(F.max("kth").alias("kth"))
    # Drives are compared after rounding to 6 decimals.
    least = reached.select("asked", "predicted_sentiment", (F.col("kth") / F.col("n_terms") - 1e-5).alias("least"))
    bounds = broadcast_if_small(terms.join(least, "asked").select("asked", "key", "predicted_sentiment", "least"))
    found = drives.join(bounds, ["key", "predicted_sentiment"]).where(F.col("drive") >= F.col("least"))
    return found.select("asked", "predicted_sentiment", "term").distinct()


def key_sentiment_drivers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per subscription key and predicted class, the ``k`` words that pushed
    the key's posts most towards the class.

    A word's drive is its count times how much likelier it is in the class
    than in the whole training text.
    """
    model = training.load_or_train(spark, data_dir)
    vocabulary = training.fit_vocabulary(spark, data_dir)
    everything = Window.partitionBy()
    overall = F.log((F.col("total_count") + 1) / (F.sum("total_count").over(everything) + F.count("*").over(everything)))
    likelihoods = training.nb_term_likelihoods(spark, data_dir).select(
        F.col("sentiment").alias("predicted_sentiment"), "term", "log_likelihood"
    )
    # One row per class and term of the vocabulary, which has a fixed size.  The others push away from the class.
    pushes = likelihoods.join(F.broadcast(vocabulary.select("term", overall.alias("overall"))), "term").select(
        "predicted_sentiment", "term", (F.col("log_likelihood") - F.col("overall")).alias("push")
    )
    pushes = F.broadcast(write_table(spark, pushes.where("push > 0"), "pushes"))

    # Keys that ask for the same terms have the same words, so these are ranked once for all of them.
    keys = subscription_terms(spark, data_dir).select("key", "terms", F.array_join("terms", " ").alias("asked"))
    keys = write_table(spark, keys, "asked-terms")
    sets = P.term_sets(keys.select(F.col("asked").alias("key"), "terms").distinct(), lambda table: write_table(spark, table, "term-sets"))
    posts = P.once_each(deliveries(spark, data_dir).select("status_id", "received_at", "content"))
    posts = posts.select("weight", tokenize("content").alias("tokens")).where(F.exists("tokens", lambda t: t.isin(sets.index.words)))
    scored = NB.score(model, posts, words_col="tokens").select("weight", "tokens", "predicted_sentiment")
    counts = (
        P.route(scored, sets.index, words_col="tokens")
        .select("key", "predicted_sentiment", F.explode("tokens").alias("term"), "weight")
        .join(pushes.select("predicted_sentiment", "term"), ["predicted_sentiment", "term"])
        .groupBy("key", "predicted_sentiment", "term")
        .agg(F.sum("weight").alias("n"))
    )
    counts = write_table(spark, counts, "term-set-words")
    drive = F.col("n") * F.col("push")
    asked = keys.select("asked", "terms").distinct()
    few = _possible_drivers(counts.join(pushes, ["predicted_sentiment", "term"]).withColumn("drive", drive), asked, k)
    # All counts of these words, and those of long queries, which are counted as a whole.
    parts = counts.withColumnRenamed("key", "term_set").join(sets.keys.withColumnRenamed("key", "asked"), "term_set")
    long = F.size(F.split("asked", " ")) > P.SUBSET_TERMS
    columns = ["asked", "predicted_sentiment", "term"]
    parts = parts.where(long).unionByName(parts.where(~long).join(broadcast_if_small(few), columns, "left_semi").select(*parts.columns))
    sums = parts.groupBy(*columns).agg(F.sum(F.col("sign") * F.col("n")).cast("bigint").alias("n"))
    drives = sums.join(pushes, ["predicted_sentiment", "term"]).withColumn("drive", drive)
    rounded = F.round("drive", 6)
    order = Window.partitionBy("asked", "predicted_sentiment").orderBy(rounded.desc(), "term")
    ranked = drives.where(rounded > 0).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    found = ranked.join(broadcast_if_small(keys.select("key", "asked")), "asked")
    return found.select("key", "predicted_sentiment", "rank", "term", "n", "drive")


# ---------------------------------------------------------------- tallies


def tally_store_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored tallies per key: rows, parsed total and unparsable counts."""
    return TL.store_totals(tally_store(spark, data_dir))


def stale_tally_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored tally keys that no subscription requests any more."""
    return TL.stale_keys(tally_store(spark, data_dir), subscriptions(spark, data_dir))
