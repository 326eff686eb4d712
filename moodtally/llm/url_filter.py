"""Judging URLs by a list of hosts and path prefixes.

A listed entry is a canonical URL: host and start of a path, such as
``example.org/en/``.  It fits its host and all subdomains, and every path that
starts with its own.  Each URL yields the canonical URLs that could fit it: one
for every parent domain and every listed path length.  A blocked Bloom filter
of the list lets few others pass; an exact hash join then removes those.  The
longest entry that fits decides.

The filter is a table of blocks, each a few 64-bit words, and its size is
bounded whatever the length of the list: a full filter passes more, and the
join still decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtally.llm.columns import cut
from moodtally.operators.joins import broadcast_if_small

# Words of 64 bits in a block, bits set per entry, and the most blocks (16 MB in all).
BLOCK_WORDS = 8
ENTRY_BITS = 6
MOST_BLOCKS = 2**18


def host_of(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(rest, upper, upper.lower()), F.lit(""))


def path_of(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _places(canonical: Column) -> Column:
    """The bits that an entry sets in its block."""
    every = [F.pmod(F.xxhash64(canonical, F.lit(k)), F.lit(64 * BLOCK_WORDS)).cast("int") for k in range(ENTRY_BITS)]
    return F.array(*every)


def _block(canonical: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(canonical), F.lit(blocks))


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """``block, words`` for the column ``canonical``; at most ``blocks`` rows."""
    bits = listed.select(_block(F.col("canonical"), blocks).alias("block"), F.explode(_places(F.col("canonical"))).alias("bit"))
    words = [
        F.expr(f"bit_or(if(bit div 64 = {k}, shiftleft(1L, cast(bit % 64 as int)), 0L))") for k in range(BLOCK_WORDS)
    ]
    return bits.groupBy("block").agg(F.array(*words).alias("words"))


def _canonical_forms(lengths: list[int]) -> Column:
    """The listed URLs that could fit ``host`` and ``path``: each parent domain with each start of the path."""
    labels = F.split("host", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    fitting = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path"))
    starts = F.transform(fitting, lambda n: F.substring(F.col("path"), F.lit(1), n))
    return F.flatten(F.transform(parents, lambda host: F.transform(starts, lambda start: F.concat(host, start))))


def judge_urls(pages: DataFrame, rules: DataFrame, unlisted: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` for the column ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``; rows with a null there are
    skipped, and of equal entries the last verdict by name counts.  ``rule`` is
    the entry that decided, host and path joined, or null; then the verdict is
    ``unlisted``.  Null URLs and those without ``://`` have an empty host and
    path.  Columns of ``pages`` with these names are replaced.  All other
    columns are moved along, so pass no page contents.
    """
    listed = cut(
        rules.dropna(subset=["host", "path", "verdict"])
        .groupBy(F.concat("host", "path").alias("canonical"))
        .agg(F.max("verdict").alias("verdict"), F.collect_set(F.length("path")).alias("lengths"))
    )
    size = listed.agg(F.count("*").alias("n"), F.array_distinct(F.flatten(F.collect_set("lengths"))).alias("lengths")).first()
    blocks = max(1, min(MOST_BLOCKS, size["n"] // 32))
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    rows = pages.select(
        F.monotonically_increasing_id().alias("row"),  # the same page may occur twice
        F.struct(*[f"`{c}`" for c in kept]).alias("page"),
        host_of("url").alias("host"),
        path_of("url").alias("path"),
    ).select("*", F.explode_outer(_canonical_forms(size["lengths"])).alias("form"))
    passes = F.forall(_places(F.col("form")), lambda b: F.getbit(F.get("words", F.floor(b / 64).cast("int")), b % 64) == 1)
    return (
        rows.withColumn("block", _block(F.col("form"), blocks))
        .join(F.broadcast(bloom_filter(listed, blocks)), "block", "left")
        # What the filter stops gets a key of its own that no entry has, so that the join deals it out evenly.
        .withColumn("canonical", F.when(passes, F.col("form")).otherwise(F.concat(F.lit("\0"), "row")))
        .join(broadcast_if_small(listed.drop("lengths")), "canonical", "left")
        .withColumn("fit", F.when(F.col("verdict").isNotNull(), F.struct(F.length("canonical"), "canonical", "verdict")))
        .groupBy("row")
        .agg(F.first("page").alias("page"), F.first("host").alias("host"), F.first("path").alias("path"), F.max("fit").alias("fit"))
        .select(
            "page.*",
            "host",
            "path",
            F.col("fit.canonical").alias("rule"),
            F.coalesce("fit.verdict", F.lit(unlisted)).alias("verdict"),
        )
    )
