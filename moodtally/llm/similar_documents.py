"""Documents linked by the Jaccard similarity of their word shingles.

An exact set-similarity join with adaptive multi-match prefixes, in blocks:

1. Documents with the same shingles are one *node*; copies cost nothing more.
2. All nodes put their shingles in one order: by hash, except that shingles
   found to be frequent come last.  Two similar sets share at least ``m``
   shingles among the first ``size - overlap + m`` of each, for every ``m``.
   Each node picks the ``m`` with the least estimated cost: a longer prefix is
   more to look up, but leaves fewer candidates to verify.
3. Nodes are dealt into small blocks, alike ones together.  Two blocks meet
   when their prefixes share shingles, and bring the nodes with at least ``m``
   shared ones.  One task then compares two blocks by full sets and returns a
   spanning forest of the links it finds, never all pairs.
4. Connected components over those links give the groups.

Shingles are compared by 64-bit hashes.  Null, empty and blank texts have no
shingles and are linked with nothing; so are rows without ``doc_id``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtally.llm.columns import cut, free_name
from moodtally.llm.components import connected_components
from moodtally.llm.shingles import set_hash, shingle_set
from moodtally.operators.joins import broadcast_if_small

# Frequent shingles told to every task; the others are ordered by hash alone.
FREQUENT_SHINGLES = 50_000
# Nodes in a block, on average, where a group of alike nodes fills several.
BLOCK_NODES = 100


def frequent_shingles(documents: DataFrame, words: int, most: int = FREQUENT_SHINGLES) -> dict[int, int]:
    """Shingles that several documents of a partition share, with their counts, most frequent first.

    They only set the order of shingles, so that counts may be low and the
    list short without changing any result.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sets, held, found, times = [], 0, np.zeros(0, np.uint64), np.zeros(0, np.int64)

        def folded():
            every = np.concatenate([found, *sets])
            weight = np.concatenate([times, np.ones(len(every) - len(found), np.int64)])
            every, at = np.unique(every, return_inverse=True)
            weight = np.bincount(at, weight, len(every)).astype(np.int64)
            top = np.flatnonzero(weight > 1)
            top = top[np.argsort(-weight[top], kind="stable")[:most]]
            return every[top], weight[top]

        for batch in batches:
            for text in batch.text:
                sets.append(shingle_set(text, words))
                held += len(sets[-1])
                if held > 4_000_000:
                    (found, times), sets, held = folded(), [], 0
        found, times = folded()
        yield pd.DataFrame({"shingle": found.view(np.int64), "n": times})

    rows = (
        documents.select("text")
        .mapInPandas(counted, "shingle long, n long")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "shingle")
        .limit(most)
        .collect()
    )
    return {r.shingle: r.n for r in rows}


def _nodes(documents: DataFrame, words: int, percent: int, frequent: dict[int, int]) -> DataFrame:
    """``doc_id, text_hash, node, n_shingles, need, own, prefix`` per document; the last three are for step 2."""
    known = np.array(sorted(frequent), np.int64).view(np.uint64)
    known = np.sort(known)
    times = np.array([frequent[int(k)] for k in known.view(np.int64)], np.int64)

    def prefix(s: np.ndarray) -> tuple[int, int, np.ndarray]:
        n = len(s)
        one = n - -(-percent * n // 100) + 1  # the prefix for m = 1
        # A partner has at most n * 100 / percent shingles and may ask for matches up to its own limit.
        longest = min(n, one + (100 * n // percent) // 32)
        cost = np.full(n, 1.0)
        if len(known):
            at = np.minimum(np.searchsorted(known, s), len(known) - 1)
            cost += np.where(known[at] == s, times[at], 0)
        order = np.argsort(cost, kind="stable")[:longest]
        spent = np.cumsum(cost[order])
        need = np.arange(1, 2 + n // 32)
        need = need[one + need - 1 <= longest]
        candidates = spent[one + need - 2] / need
        best = int(need[np.argmin(10 * candidates + need)])
        return best, one + best - 1, s[order]

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Arrow keeps 64-bit numbers beside nulls as they are.
        for batch in batches:
            sets = [shingle_set(text, words) for text in batch["text"].to_pylist()]
            found = [prefix(s) if len(s) else (0, 0, s) for s in sets]
            need, own, prefixes = zip(*found) if found else ((), (), ())
            columns = {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "node": pa.array([set_hash(s) if len(s) else None for s in sets], pa.int64()),
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "need": pa.array(need, pa.int32()),
                "own": pa.array(own, pa.int32()),
                "prefix": pa.array([p.view(np.int64) for p in prefixes], pa.list_(pa.int64())),
            }
            yield pa.RecordBatch.from_pydict(columns)

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_hash"))
    return rows.mapInArrow(
        described, "doc_id long, text_hash long, node long, n_shingles long, need int, own int, prefix array<long>"
    )


def _meetings(nodes: DataFrame, percent: int) -> DataFrame:
    """``block_a, block_b, node``: which nodes two blocks bring when they are compared."""
    # Sets of similar documents differ in size by one band at most; the bands are a hair wider against rounding.
    width = max(-math.log(percent / 100), 1e-6) * 1.0001
    band = F.floor(F.log("n_shingles") / width).alias("band")
    index = nodes.select("node", band, "need", "own", F.posexplode("prefix").alias("at", "shingle"))
    shared = index.groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1")
    index = cut(index.join(shared, "shingle").select("node", "band", "need", (F.col("at") < F.col("own")).alias("own"), "shingle", "n"))
    home = index.groupBy("node", "band").agg(F.max(F.struct("n", "shingle")).alias("most"))
    home = home.select("node", "band", F.col("most.shingle").alias("home"), F.col("most.n").alias("n"))
    blocks = home.select(
        "node", F.xxhash64("home", "band", F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / BLOCK_NODES))).alias("block")
    )
    index = index.drop("n").join(blocks, "node")
    meets = (
        index.groupBy("shingle", "block", "band")
        .agg(F.count("*").alias("n"))
        .groupBy("shingle")
        .agg(F.collect_list(F.struct("block", "band", "n")).alias("others"))
    )
    fitting = "filter(others, o -> abs(o.band - band) <= 1 and (o.block <> block or o.n > 1))"
    return (
        index.filter("own")
        .join(meets, "shingle")
        .select("node", "need", "block", F.explode(F.expr(fitting)).alias("o"))
        .groupBy(F.least("block", "o.block").alias("block_a"), F.greatest("block", "o.block").alias("block_b"), "node")
        .agg(F.count("*").alias("hits"), F.first("need").alias("need"))
        .filter("hits >= need")
        .select("block_a", "block_b", "node")
    )


def forest(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the same nodes as all pairs with enough similarity would."""
    sizes = np.array([len(s) for s in sets])
    every = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(every, return_inverse=True, return_counts=True)
    keep = times[column] > 1
    owner, column = owner[keep], column[keep]
    _, column = np.unique(column, return_inverse=True)
    shared = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        shared += part @ part.T
    union = sizes[:, None] + sizes[None, :] - shared
    alike = 100 * shared.astype(np.int64) >= percent * union.astype(np.int64)
    links, left = [], np.ones(len(sets), bool)
    for start in range(len(sets)):
        if left[start]:
            left[start], reached = False, [start]
            while reached:
                at = reached.pop()
                new = np.flatnonzero(alike[at] & left)
                left[new] = False
                reached.extend(new)
                links.extend((int(nodes[start]), int(nodes[x])) for x in new)
    return links


def _links(documents: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """``a, b``: links between nodes, enough to connect every pair that is similar."""
    meetings = _meetings(nodes, percent)
    bring = meetings.groupBy("block_a", "block_b").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    meetings = cut(meetings.join(bring, ["block_a", "block_b"]).join(nodes.select("node", "doc_id").distinct(), "node"))
    wanted = broadcast_if_small(meetings.select("doc_id").distinct())

    def with_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch.text]
            yield pd.DataFrame({"node": [set_hash(s) for s in sets], "shingles": [s.view(np.int64) for s in sets]})

    sets = (
        documents.select("doc_id", "text")
        .join(wanted, "doc_id", "left_semi")
        .mapInPandas(with_sets, "node long, shingles array<long>")
    )

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, group = None, {}  # by node: an id that occurs twice brings its set twice

        def found():
            links = forest(np.array(list(group)), list(group.values()), percent) if len(group) > 1 else []
            return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

        for batch in batches:
            out = []
            for a, b, node, shingles in zip(batch.block_a, batch.block_b, batch.node, batch.shingles):
                if (a, b) != key:
                    out.append(found())
                    key, group = (a, b), {}
                group[node] = shingles
            yield pd.concat(out) if out else pd.DataFrame({"a": [], "b": []}, dtype="int64")
        yield found()

    return (
        sets.join(broadcast_if_small(meetings.drop("doc_id")), "node")
        .repartition("block_a", "block_b")
        .sortWithinPartitions("block_a", "block_b")
        .select("block_a", "block_b", "node", "shingles")
        .mapInPandas(compared, "a long, b long")
    )


def similar_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, node, text_hash`` for each row of ``documents``.

    Two documents are linked when 100 * intersection >= ``percent`` * union of
    their sets of ``words``-word shingles.  ``component_id`` is the smallest
    ``doc_id`` that links lead to, the document's own included.  ``node`` is
    the same for documents with equal sets, null for those without words.
    """
    frequent = frequent_shingles(documents, words)
    described = cut(_nodes(documents, words, percent, frequent))
    of_nodes = described.filter("node is not null and doc_id is not null")
    # Each set of shingles is looked up once, for the smallest id that has it.
    first = cut(of_nodes.groupBy("node").agg(F.min("doc_id").alias("doc_id")))
    once = of_nodes.join(broadcast_if_small(first), ["node", "doc_id"], "left_semi")
    components = connected_components(_links(documents, once, words, percent))
    named = first.join(components, "node", "left")
    named = named.select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(least, "component").select("node", "component_id")
    return described.drop("need", "own", "prefix").join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "node", "text_hash"
    )


def without_near_copies(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of ``similar_groups``: the one with the smallest ``doc_id``.

    Documents without words and those without ``doc_id`` all stay.
    """
    groups = cut(similar_groups(documents, words, percent).filter("node is not null and doc_id is not null"))
    key = ["doc_id", "text_hash"]
    copies = groups.filter("doc_id <> component_id").select(*key).distinct()
    repeated = groups.filter("doc_id = component_id").groupBy("node", "doc_id").agg(
        F.count("*").alias("n"), F.min("text_hash").alias("kept"), F.collect_set("text_hash").alias("text_hash")
    ).filter("n > 1")
    # The same id with the same shingles several times: all go but one.
    again = repeated.select("doc_id", F.explode("text_hash").alias("text_hash"))
    gone = broadcast_if_small(cut(copies.union(again).distinct()))
    back = broadcast_if_small(cut(repeated.select("doc_id", F.col("kept").alias("text_hash"))))
    hashed = free_name(documents, "text_hash")
    rows = documents.withColumn(hashed, F.xxhash64("text"))
    same = lambda side: (rows["doc_id"] == side["doc_id"]) & (rows[hashed] == side["text_hash"])
    once = rows.join(back, same(back), "left_semi").dropDuplicates(["doc_id", hashed])
    return rows.join(gone, same(gone), "left_anti").union(once).drop(hashed)
