"""Dropping lines that recur across documents, found by a tree of line templates.

The tree has a fixed depth: lines go by their number of tokens, then by their
first tokens.  A token with a digit is a variable field at every place.  Within
a leaf, any other token is fixed if enough of the leaf's lines have it at the
same place.  A leaf can hold many templates or one, so it is read with several
shares for "enough".  Lines with the same fixed tokens share a template, and so
do equal lines.  A template found in enough documents is dropped from all of them.

Copies of whole documents are another operator's job, and their lines recur
without being boilerplate.  So documents most of whose lines stand together in
one other document count once, and they keep their text if they would lose most
of it.  Equal texts count once, too.

Everything is DataFrame expressions; no group is gathered beyond one line's
places or one document's dropped lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtally.llm.columns import cut, free_name
from moodtally.operators.joins import broadcast_if_small

# Leading tokens that lead to a leaf, and those that tell how a line opens.
DEPTH = 3
OPENING = 6
# A line of so many tokens is long: chance can't repeat it, so two documents are enough.
LONG_LINE = 50
# A token is fixed if one in so many lines of its leaf have it, and two at least.  The last bounds the fixed tokens of a place.
ONE_IN = (2, 8, 32, 128)
FIELD = "<*>"


def _lines(texts: DataFrame) -> DataFrame:
    """``key, total, at, chars, masked, size, whole, opening, leaf`` for every line that isn't blank.

    ``masked`` is the line with ``FIELD`` for each token that has a digit, and
    ``size`` its number of tokens.
    """
    leading = lambda line, n: F.substring_index(line, " ", n)
    first = leading(F.col("masked"), OPENING)
    fields = (F.length(first) - F.length(F.replace(first, F.lit(FIELD)))) / len(FIELD)
    return (
        texts.select("key", F.length("text").alias("total"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .filter(F.trim("line") != "")
        .withColumn("masked", F.regexp_replace("line", "(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", FIELD))
        .withColumn("size", F.length("line") - F.length(F.replace("line", F.lit(" "))) + 1)
        .select(
            "key",
            "total",
            "at",
            F.length("line").alias("chars"),
            "masked",
            "size",
            F.xxhash64("line").alias("whole"),
            # Numbers don't tell openings apart, unless there is little else.
            F.xxhash64(F.when(2 * fields <= F.least("size", F.lit(OPENING)), first).otherwise(leading(F.col("line"), OPENING))).alias("opening"),
            F.xxhash64("size", leading(F.col("masked"), DEPTH)).alias("leaf"),
        )
    )


def _copies(narrow: DataFrame) -> DataFrame:
    """``key, counted`` of texts most of whose lines stand together in one other text.

    Lines stand together if their neighbours open alike, too; a text's only
    line has no neighbours.  Of all texts with a pair of neighbours, only the
    smallest and the largest key are compared, so common pairs cost no more
    than others.  One text of a group of copies is ``counted``.
    """
    order = Window.partitionBy("key").orderBy("at")
    pair = lambda a, b: F.when(a.isNotNull() & b.isNotNull(), F.xxhash64(a, b))
    opening, before, after = F.col("opening"), F.lag("opening").over(order), F.lead("opening").over(order)
    placed = cut(narrow.select("key", "at", "chars", "opening", pair(before, opening).alias("before"), pair(opening, after).alias("after")))
    alone = F.when(F.col("before").isNull() & F.col("after").isNull(), F.col("opening"))
    holders = (
        placed.select("key", F.explode(F.array("after", "opening")).alias("pair"))
        .filter("pair is not null")
        .groupBy("pair")
        .agg(F.min("key").alias("low"), F.max("key").alias("high"))
        .filter("low < high")
    )
    # Written first, so that Spark can broadcast it or split the rows of a very common pair.
    holders = broadcast_if_small(cut(holders))
    together = (
        placed.select("key", "at", "chars", F.explode(F.array("before", "after", alone)).alias("pair"))
        .filter("pair is not null")
        .join(holders, "pair")
        .select("key", "at", "chars", F.explode(F.array("low", "high")).alias("other"))
        .filter("key <> other")
        .distinct()
        .groupBy("key", "other")
        .agg(F.count("*").alias("shared"), F.sum("chars").alias("shared_chars"))
    )
    sizes = placed.groupBy("key").agg(F.count("*").alias("lines"), F.sum("chars").alias("chars"))
    return (
        together.join(sizes, "key")
        .filter("2 * shared > lines and 2 * shared_chars > chars")
        .groupBy("key")
        .agg(F.min("other").alias("other"))
        .select("key", (F.col("key") < F.col("other")).alias("counted"))
    )


def _half_fixed(tokens: Column) -> Column:
    return 2 * F.size(F.filter(tokens, lambda t: t != FIELD)) >= F.size(tokens)


def _templates(lines: DataFrame) -> DataFrame:
    """A row for each ``template`` of each of ``lines``.

    At least half of a template's tokens are fixed.  If a token has to be
    common to be fixed, this also holds behind the tokens that lead to the
    leaf, which all its lines have.
    """
    least = lambda one_in: F.greatest(F.lit(2), F.ceil(F.col("leaf_lines") / one_in))
    common = (F.col("token") != FIELD) & (F.col("n") >= least(ONE_IN[-1]))
    fixed = (
        lines.filter("counted")
        .select("leaf", "leaf_lines", "repeats", F.posexplode("tokens").alias("place", "token"))
        .groupBy("leaf", "leaf_lines", "place", "token")
        # Equal texts count once, together.
        .agg(F.round(F.sum(1 / F.col("repeats"))).cast("long").alias("n"))
        .groupBy("leaf", "place")
        .agg(F.collect_list(F.when(common, F.struct("token", "n"))).alias("tokens"))
        .groupBy("leaf")
        .agg(F.sort_array(F.collect_list(F.struct("place", "tokens"))).alias("fixed"))
        .select("leaf", F.transform("fixed.tokens", F.map_from_entries).alias("fixed"))
    )
    found = lines.join(fixed, "leaf", "left").withColumn("n", F.expr("transform(tokens, (t, i) -> coalesce(get(fixed, i)[t], 0))"))

    def template(tokens, anywhere):
        behind = F.slice(tokens, DEPTH + 1, F.size(tokens))
        return F.when(_half_fixed(tokens) & (anywhere | _half_fixed(behind)), F.xxhash64("leaf", tokens))

    def kept(at):
        return F.zip_with("tokens", "n", lambda t, n: F.when(n >= at, t).otherwise(F.lit(FIELD)))

    shared = [template(kept(least(k)), least(k) == 2) for k in ONE_IN]
    every = F.array_distinct(F.array_compact(F.array("whole", template(F.col("tokens"), F.lit(True)), *shared)))
    return found.select("key", "total", "at", "chars", "copy", "counted", (F.size("tokens") >= LONG_LINE).alias("long"), F.explode(every).alias("template"))


def drop_recurring_lines(documents: DataFrame, least: int = 3) -> DataFrame:
    """``documents`` without the lines whose template ``least`` documents share.

    All columns stay; ``text`` loses its recurring lines, and ``n_chars``, if
    there is one, follows it.  Null texts stay null, and a text without
    recurring lines stays as it is.
    """
    key, dropped = free_name(documents, "text_key"), free_name(documents, "dropped_lines")
    texts = documents.filter("text is not null").select(F.xxhash64("text").alias("key"), "text")
    narrow = cut(
        _lines(texts)
        .groupBy("key", "at")
        .agg(*[F.first(c).alias(c) for c in ("chars", "leaf", "opening")], F.count("*").alias("repeats"))
    )
    repeated = narrow.filter("repeats > 1").groupBy("key").agg(F.first("repeats").alias("repeats"))
    copies = cut(_copies(narrow).join(repeated, "key", "full"))
    leaves = (
        narrow.join(broadcast_if_small(copies.filter("not counted")), "key", "left_anti")
        .groupBy("leaf", "key")
        .agg(F.count("*").alias("n"))
        .groupBy("leaf")
        .agg(F.count("*").alias("texts"), F.sum("n").alias("leaf_lines"))
        .filter("texts > 1")
        .select("leaf", "leaf_lines")
    )
    lines = (
        _lines(texts)
        .drop("opening", "size")
        .join(broadcast_if_small(cut(leaves)), "leaf")
        .withColumn("tokens", F.split("masked", " "))
        .drop("masked")
        .join(broadcast_if_small(copies), "key", "left")
        .withColumn("copy", F.col("counted").isNotNull())
        .withColumn("counted", F.coalesce("counted", F.lit(True)))
        .withColumn("repeats", F.coalesce("repeats", F.lit(1)))
    )
    found = cut(_templates(cut(lines)))
    recurring = (
        found.filter("counted")
        .select("key", "template", "long")
        .distinct()
        .groupBy("template")
        .agg(F.count("*").alias("texts"), F.first("long").alias("long"))
        .filter((F.col("texts") >= least) | (F.col("long") & (F.col("texts") >= 2)))
        .select("template")
    )
    drops = (
        found.join(broadcast_if_small(cut(recurring)), "template")
        .dropDuplicates(["key", "at"])
        .groupBy("key")
        .agg(F.collect_list("at").alias(dropped), F.sum("chars").alias("chars"), F.first("total").alias("total"), F.first("copy").alias("copy"))
        .filter("not copy or 2 * chars <= total")
        .select(F.col("key").alias(key), dropped)
    )
    rest = F.array_join(
        F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains(dropped, at)), "\n"
    )
    out = documents.withColumn(key, F.xxhash64("text")).join(drops, key, "left")
    out = out.withColumn("text", F.when(F.col(dropped).isNull(), F.col("text")).otherwise(rest))
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.when(F.col(dropped).isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return out.select(*[f"`{c}`" for c in documents.columns])
