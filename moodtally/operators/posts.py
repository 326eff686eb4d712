"""Feed statuses: flattening, validation, de-duplication and keyword routing.

Routing is a broadcast equi-join of each post's distinct tokens against the
exploded subscription terms.  To count a post once per key however many of
the key's terms it holds, only the match on the smallest shared term is kept;
that filter needs no shuffle and no row id, so the same code runs on batch
tables and inside a streaming plan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtally.functions.text import clean_text, full_text, tokenize
from moodtally.operators.joins import broadcast_if_small


def flatten_statuses(statuses: DataFrame) -> DataFrame:
    """Nested statuses to flat posts.

    ``user_id`` is the author id in decimal text (exact above 2^53);
    ``content`` is the full text with line feeds and tabs made spaces.
    """
    return statuses.select(
        "status_id",
        "created_at",
        "received_at",
        F.col("user.id").cast("string").alias("user_id"),
        F.col("user.screen_name").alias("screen_name"),
        clean_text(full_text("text", "extended_tweet")).alias("content"),
    )


def status_problems(statuses: DataFrame) -> DataFrame:
    """Statuses that fail a check, with the first failing reason.

    'no_text': no text at all; 'clock': received before created;
    'no_screen_name': author without a screen name.
    """
    reason = (
        F.when(full_text("text", "extended_tweet").isNull(), F.lit("no_text"))
        .when(F.col("received_at") < F.col("created_at"), F.lit("clock"))
        .when(F.col("user.screen_name").isNull(), F.lit("no_screen_name"))
    )
    return statuses.select("status_id", "received_at", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def first_deliveries(statuses: DataFrame) -> DataFrame:
    """One row per status_id: the delivery with the smallest received_at.

    One shuffle by status id (uniform; re-deliveries are at most a few per id)
    with map-side partial aggregation.
    """
    cols = [c for c in statuses.columns if c != "status_id"]
    first = F.min_by(F.struct(*cols), F.col("received_at"))
    return statuses.groupBy("status_id").agg(first.alias("f")).select("status_id", "f.*")


def once_each(posts: DataFrame) -> DataFrame:
    """``posts`` with a ``weight`` to sum, so that each status counts once, by
    its first delivery.

    Few statuses are delivered again.  All deliveries weigh 1; those of
    repeated statuses are taken away again (-1) and their first ones added, so
    only the texts of repeated statuses are shuffled.
    """
    copies = posts.groupBy("status_id").agg(F.count(F.lit(1)).alias("copies"))
    repeated = broadcast_if_small(copies.where("copies > 1").select("status_id"))
    again = posts.join(repeated, "status_id", "left_semi").select(*posts.columns)
    firsts = first_deliveries(again).select(*posts.columns)
    weighted = [df.withColumn("weight", F.lit(w)) for df, w in ((posts, 1), (again, -1), (firsts, 1))]
    return weighted[0].unionByName(weighted[1]).unionByName(weighted[2])


def subscription_terms(subscriptions: DataFrame) -> DataFrame:
    """Per key: the sorted distinct tokens of all its non-null queries.

    Keys whose queries hold no token get an empty list.
    """
    tokens = subscriptions.select("key", F.explode_outer(tokenize("query")).alias("term"))
    return tokens.groupBy("key").agg(F.array_sort(F.collect_set("term")).alias("terms"))


def latest_subscriptions(requests: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Upsert requests into a table keyed by subscription key.

    ``current`` (optional) has the output columns; the latest request by
    ``requested_at`` wins and ``n_requests`` adds up, so applying requests in
    any order or grouping gives the same table.
    """
    incoming = requests.select("key", "query", "requested_at", F.lit(1).cast("bigint").alias("n_requests"))
    rows = incoming if current is None else current.unionByName(incoming)
    latest = F.max_by(F.struct("query", "requested_at"), F.col("requested_at"))
    return rows.groupBy("key").agg(
        latest.alias("l"), F.sum("n_requests").alias("n_requests")
    ).select("key", "l.query", "l.requested_at", "n_requests")


def term_index(terms: DataFrame, check_size: bool = True) -> DataFrame:
    """(term, key, terms) rows for the routing join, broadcast when small.

    With ``check_size=False`` the caller guarantees the bound (for example a
    single request's terms) and the rows are broadcast without counting.
    """
    exploded = terms.select(F.explode("terms").alias("term"), "key", F.col("terms").alias("key_terms"))
    return broadcast_if_small(exploded) if check_size else F.broadcast(exploded)


# Keys with more terms than this are matched as a whole: n terms have 2**n - 1 subsets.
SUBSET_TERMS = 6


@dataclass
class SetIndex:
    """What ``route`` needs to find the term sets of a post.

    ``rows`` has ``lookup, key, key_terms, every``: a set that must be there as
    a whole is looked up by its term or by its two rarest terms, so that a post
    meets few sets in vain however many there are.  ``words`` are all terms.
    """

    rows: DataFrame
    words: list[str]


@dataclass
class TermSets:
    """Sets of subscription terms to count posts by, instead of by key.

    The more subscriptions there are, the more of them a post matches; sets of
    terms are far fewer and shared.  By inclusion and exclusion, the posts with
    any term of a key are those with its single terms, less those with two of
    them, plus those with three, and so on.  So posts are counted once per set
    whose terms they all have, and ``per_key`` adds the counts up.

    ``index`` is for ``route``, with the name of a set as ``key``; ``keys`` has
    ``term_set, key, sign``.
    """

    index: SetIndex
    keys: DataFrame

    def per_key(self, counts: DataFrame, values: tuple[str, ...] = ("n",)) -> DataFrame:
        """Counts per key from counts per set; other columns are grouped by."""
        others = [c for c in counts.columns if c not in ("key", *values)]
        rows = counts.withColumnRenamed("key", "term_set").join(self.keys, "term_set")
        sums = [F.sum(F.col("sign") * F.col(v)).cast("bigint").alias(v) for v in values]
        some = " or ".join(f"{v} <> 0" for v in values)
        return rows.groupBy("key", *others).agg(*sums).where(some).select(*counts.columns)


def term_sets(terms: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda table: table) -> TermSets:
    """The sets for keys with their ``terms`` (see ``subscription_terms``).

    Jobs that use them again and again, such as streams, can have their tables
    stored by ``keep``, which returns the stored table.
    """
    few = terms.where(F.size("terms").between(1, SUBSET_TERMS))
    subsets = F.expr(
        "transform(sequence(1, cast(pow(2, size(terms)) as int) - 1), m -> filter(terms, (t, i) -> getbit(m, i) = 1))"
    )
    parts = few.select("key", F.explode(subsets).alias("terms")).select(
        "key", "terms", F.when(F.size("terms") % 2 == 1, 1).otherwise(-1).alias("sign"), F.lit(True).alias("every")
    )
    many = terms.where(F.size("terms") > SUBSET_TERMS).select("key", "terms", F.lit(1).alias("sign"), F.lit(False).alias("every"))
    # Tokens hold no spaces or commas, so names are unique.
    name = F.when(F.col("every"), F.array_join("terms", " ")).otherwise(F.array_join("terms", ","))
    named = parts.unionByName(many).withColumn("term_set", name)
    sets = named.groupBy("term_set").agg(F.first("terms").alias("key_terms"), F.first("every").alias("every"))
    columns = [F.col("term_set").alias("key"), "key_terms", "every"]
    rows = sets.select(F.explode("key_terms").alias("term"), *columns)
    common = rows.groupBy("term").agg(F.count("*").alias("sets"))
    rarest = F.slice(F.array_sort(F.collect_list(F.struct("sets", "term"))), 1, 2)["term"]
    whole = rows.where("every").join(common, "term").groupBy("key").agg(
        F.array_join(F.array_sort(rarest), " ").alias("lookup"), F.first("key_terms").alias("key_terms")
    )
    index = whole.select("lookup", "key", "key_terms", F.lit(True).alias("every")).unionByName(
        rows.where("not every").withColumnRenamed("term", "lookup")
    )
    # The subscribed words alone, like a vocabulary: tasks look each word of a post up in a hash set.
    words = [r.term for r in common.select("term").collect()]
    keys = named.select("term_set", "key", "sign")
    return TermSets(SetIndex(broadcast_if_small(keep(index)), words), broadcast_if_small(keep(keys)))


def subscribed_words(tokens, index: SetIndex):
    """Column: the sorted distinct words of ``tokens`` that any term set has."""
    return F.array_sort(F.array_distinct(F.filter(tokens, lambda t: t.isin(index.words))))


def _route_to_sets(posts: DataFrame, index: SetIndex, tokens) -> DataFrame:
    pairs = "transform(_words, (a, i) -> transform(slice(_words, i + 2, size(_words)), b -> concat(a, ' ', b)))"
    found = posts.withColumn("_words", subscribed_words(tokens, index))
    joined = found.withColumn("lookup", F.explode(F.expr(f"concat(_words, flatten({pairs}))"))).join(index.rows, "lookup")
    whole = (F.size("key_terms") <= 2) | (F.size(F.array_except("key_terms", "_words")) == 0)
    first_match = F.col("lookup") == F.array_min(F.array_intersect("_words", "key_terms"))
    return joined.where(F.when(F.col("every"), whole).otherwise(first_match)).drop("lookup", "key_terms", "every", "_words")


def route(
    posts: DataFrame, index: DataFrame | SetIndex, text_col: str = "content", keep_tokens: bool = False, words_col: str | None = None
) -> DataFrame:
    """Pair each post row with every key one of whose terms is among its tokens.

    Each (post row, key) pair appears once: the match on the smallest shared
    term is kept.  Adds ``key`` (and ``tokens`` with ``keep_tokens``, for a
    scorer that can reuse them); keeps all post columns.  With the index of
    ``TermSets``, ``key`` is a set, which may need all its terms.  Posts that
    carry their tokens already have them in ``words_col``.
    """
    tokens = F.col(words_col) if words_col else tokenize(text_col)
    if isinstance(index, SetIndex):
        return _route_to_sets(posts.withColumn("tokens", tokens) if keep_tokens else posts, index, tokens)
    with_tokens = posts.withColumn("_tokens", tokens)
    exploded = with_tokens.withColumn("term", F.explode(F.array_distinct("_tokens")))
    joined = exploded.join(index, "term")
    first_match = F.array_min(F.array_intersect(F.col("_tokens"), F.col("key_terms")))
    routed = joined.where(F.col("term") == first_match).drop("term", "key_terms")
    if keep_tokens:
        return routed.withColumnRenamed("_tokens", "tokens")
    return routed.drop("_tokens")


def track_keywords(posts: DataFrame, terms: DataFrame, text_col: str = "content") -> DataFrame:
    """Route posts to keys (see ``route``), building the term index here."""
    return route(posts, term_index(terms), text_col)


def utc_floor(ts, seconds: int):
    """Start of the UTC interval of ``seconds`` that holds ``ts``."""
    step = seconds * 1_000_000
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(col) / F.lit(step)) * F.lit(step))


def utc_date(ts):
    """UTC calendar date of ``ts``, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def delay_seconds(later="received_at", earlier="created_at"):
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(1_000_000.0)
