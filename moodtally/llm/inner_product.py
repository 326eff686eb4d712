"""Exact search for the largest inner products, by columnar branch and bound.

Vectors are compared in blocks of queries and of candidates.  Within a pair of
blocks the candidates lie column by column.  Products are added up one group of
dimensions after another; after each, what the remaining dimensions can still
add is at most the product of the two remaining lengths (Cauchy-Schwarz).
Pairs that can't reach the query's k-th best score so far are dropped and the
rest is compacted, so that later dimensions are read for few of them.

Each pair of blocks is one group of bounded size in the shuffle, so a search of
any size spreads evenly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtally.llm.columns import cut
from moodtally.llm.vectors import best, matrix, usable_vectors

# Vectors in a block, on average, and dimensions taken at a time.
BLOCK_VECTORS = 4096
DIMENSIONS = 16


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """Indices of query and vector, and their products: each query's ``k`` best, ties to smaller ids.

    Components are whole numbers.  Rounded sums only drop pairs that are clearly
    too small; the others are compared by exact products, in 64-bit integers.
    """
    by_id = np.argsort(ids)
    columns, ids = np.ascontiguousarray(vectors[by_id].T), ids[by_id]
    whole, whole_queries = vectors[by_id].astype(np.int64), queries.astype(np.int64)
    starts = range(0, len(columns), DIMENSIONS)
    rest_of = lambda x: np.sqrt(np.array([(x[s:] ** 2).sum(0) for s in [*starts, len(x)]]))
    rest, query_rest = rest_of(columns), rest_of(queries.T)
    found = []
    for q, query in enumerate(queries):
        # The candidates most like the query in length and first dimensions set the bar.
        alive = np.flatnonzero(ids != query_ids[q])
        total = query[:DIMENSIONS] @ columns[:DIMENSIONS, alive]
        if len(alive) > k:
            top = alive[np.argpartition(-total, k)[:k]]
            bar = (whole[top] @ whole_queries[q]).min()
        else:
            bar = -np.inf
        for step, start in enumerate(starts):
            if step:
                total = total + query[start : start + DIMENSIONS] @ columns[start : start + DIMENSIONS, alive]
            # A little slack, as sums and lengths are rounded.
            slack = 1e-9 * query_rest[0, q] * rest[0, alive]
            may = total + query_rest[step + 1, q] * rest[step + 1, alive] + slack >= bar
            alive, total = alive[may], total[may]
        product = whole[alive] @ whole_queries[q]
        order = np.lexsort((ids[alive], -product))[:k]
        found.append((np.full(len(order), q), by_id[alive[order]], product[order]))
    return map(np.concatenate, zip(*found))


def largest_products(embeddings: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` largest inner products.

    Both tables have ``vec_id`` and ``embedding``; every component x counts as
    floor(``scale`` * x).  A query isn't compared with its own id.  Vectors
    that ``usable_vectors`` leaves out take no part; of vectors of different
    length, the shorter one is filled with zeros, and an empty one is all zeros.
    """

    def blocks(rows: DataFrame) -> tuple[DataFrame, int]:
        rows = usable_vectors(rows, zero=True)
        rows = cut(rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x * scale).cast("double")).alias("x")))
        n = -(-rows.count() // BLOCK_VECTORS) or 1
        return rows.withColumn("block", F.pmod(F.monotonically_increasing_id(), F.lit(n))), n

    (vectors, n), (asked, m) = blocks(embeddings), blocks(queries)
    vectors = vectors.select("vec_id", "x", F.col("block").alias("v"), F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias("q"))
    asked = asked.select("vec_id", "x", F.col("block").alias("q"), F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("v"))

    def searched(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if not len(a) or not len(b):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        width = max(a.x.map(len).max(), b.x.map(len).max())
        fill = lambda xs: matrix(xs.map(lambda x: np.pad(x, (0, width - len(x)))))
        ids, query_ids = a.vec_id.to_numpy(), b.vec_id.to_numpy()
        q, v, score = search_block(fill(b.x), query_ids, fill(a.x), ids, k)
        return pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[v], "score": score})

    found = (
        vectors.groupBy("v", "q")
        .cogroup(asked.groupBy("v", "q"))
        .applyInPandas(searched, "query_id long, vec_id long, score long")
    )
    return best(found, k, ascending=False)
