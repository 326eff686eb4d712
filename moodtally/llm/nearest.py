"""Approximate nearest neighbours by several shifted space-filling curves.

Every vector is projected to a few random directions, shifted at random, and
numbered along a Hilbert curve; near vectors tend to get near numbers.  This is
done for several curves.  Spark sorts the vectors along all curves at once, by
range partitioning, and each query looks through a window around its place on
each curve.  Candidates of all windows are ranked by their true distance and
merged.

A window is a share of all vectors, so the share of true neighbours found does
not fall as the table grows.  Of equal vectors only the ``k`` + 1 with the
smallest ids are candidates, since no answer can hold more of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtally.llm.columns import cut
from moodtally.llm.vectors import best, matrix, usable_vectors

CURVES = 8
DIRECTIONS = 8
BITS = 7
# Share of all vectors that a query looks at to either side of its place on a curve.
WINDOW = 0.1
# Neighbours on a curve that one task compares at a time.
BLOCK_VECTORS = 2048
# Queries that one task compares with them, on average at most.
BLOCK_QUERIES = 4096


def hilbert_numbers(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each cell (row of ``cells``, integers below 2**bits) on the Hilbert curve.

    From the highest bit down, each step turns and mirrors the axes as the
    curve does inside the half that the cell lies in; the Gray code of the bits
    is then undone.
    """
    axes = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in axes:
            upper = (axis >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(upper, low, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes)
    flips = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= flips
    place = np.zeros_like(flips)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | (axis >> bit & 1)
    return place


def curve_places(vectors: np.ndarray, reach: float, curves: int, seed: int = 0) -> np.ndarray:
    """Places of each vector on every curve; components beyond ``reach`` count as ``reach``."""
    random = np.random.default_rng(seed)
    out = []
    for _ in range(curves):
        directions = np.linalg.qr(random.normal(size=(vectors.shape[1], vectors.shape[1])))[0][:, :DIRECTIONS]
        at = np.clip(vectors @ directions / reach, -1, 1) / 2 + 0.5
        shifted = (at + random.random(directions.shape[1])) / 2
        out.append(hilbert_numbers((shifted * (2**BITS - 1)).astype(np.int64), BITS))
    return np.stack(out, 1)


def _ranks(vectors: DataFrame, curves: int) -> DataFrame:
    """``curve, rank, vec_id``: the order of the vectors along each curve, from 0."""
    # Three standard deviations of an average component.
    reach = 3 * (vectors.agg(F.avg(F.expr("aggregate(embedding, 0D, (s, x) -> s + x * x) / size(embedding)"))).first()[0] or 1) ** 0.5

    @F.pandas_udf("array<long>")
    def places(x: pd.Series) -> pd.Series:
        return pd.Series(list(curve_places(matrix(x), reach, curves)))

    ordered = cut(
        vectors.select("vec_id", F.posexplode(places("embedding")).alias("curve", "place"))
        .repartitionByRange("curve", "place", "vec_id")
        .sortWithinPartitions("curve", "place", "vec_id")
        .select("curve", "vec_id")
    )
    numbered = ordered.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"))
    first = Window.partitionBy("curve").orderBy("part")
    # One row per curve and partition: how many vectors come before it on that curve.
    before = (
        numbered.groupBy("curve", "part")
        .agg(F.count("*").alias("n"), F.min("row").alias("first_row"))
        .withColumn("before", F.sum("n").over(first) - F.col("n"))
    )
    return numbered.join(F.broadcast(before), ["curve", "part"]).select(
        "curve", (F.col("before") + F.col("row") - F.col("first_row")).alias("rank"), "vec_id"
    )


def nearest(embeddings: DataFrame, queries: DataFrame, k: int = 10, curves: int = CURVES, window: float = WINDOW) -> DataFrame:
    """``query_id, rank, vec_id, score``: about the ``k`` nearest vectors of each query.

    ``queries`` holds ``vec_id`` of rows of ``embeddings``.  ``score`` is the
    Euclidean distance; ties go to the smaller id.  A query isn't compared with
    its own id.  Null and zero vectors, and others that ``usable_vectors``
    leaves out, take no part; all vectors must have the same length.
    """
    vectors = cut(usable_vectors(embeddings, zero=False))
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    candidates = vectors.withColumn("copy", copy).filter(F.col("copy") <= k + 1).drop("copy")
    asked = vectors.join(queries.select("vec_id").distinct(), "vec_id", "left_semi").select("vec_id", F.lit(True).alias("asks"))
    searched = cut(candidates.withColumn("candidate", F.lit(True)).join(asked, "vec_id", "full").select("vec_id", "candidate", "asks"))
    searched = cut(searched.join(vectors, "vec_id"))
    n = searched.count()
    half = max(k + 1, int(np.ceil(window * n)))
    ranks = _ranks(searched, curves).join(searched, "vec_id")
    block = lambda rank: F.floor(rank / BLOCK_VECTORS)
    rank = F.col("rank")
    # Queries are dealt into groups of bounded size, and each gets a copy of the candidates.
    groups = -(-searched.filter("asks").count() // BLOCK_QUERIES) or 1
    views = ranks.filter("asks").select(
        F.col("curve").alias("on_curve"),
        F.explode(F.sequence(block(F.greatest(rank - half, F.lit(0))), block(F.least(rank + half, F.lit(n - 1))))).alias("in_block"),
        F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("in_group"),
        rank.alias("place"),
        F.col("vec_id").alias("query_id"),
        F.col("embedding").alias("x"),
    )
    held = ranks.filter("candidate").select(
        "curve", block(rank).alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"), "rank", "vec_id", "embedding"
    )

    def compared(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        a, rows = a.sort_values("vec_id"), []
        x, ids, places = matrix(a.embedding), a.vec_id.to_numpy(), a["rank"].to_numpy()
        for query_id, place, y in zip(b.query_id, b.place, b.x):
            near = np.flatnonzero((np.abs(places - place) <= half) & (ids != query_id))
            distance = np.sqrt(((x[near] - y) ** 2).sum(1)) if len(near) else np.zeros(0)
            top = np.argsort(distance, kind="stable")[:k]
            rows.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near[top]], "score": distance[top]}))
        return pd.concat(rows) if rows else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = (
        held.groupBy("curve", "block", "group")
        .cogroup(views.groupBy("on_curve", "in_block", "in_group"))
        .applyInPandas(compared, "query_id long, vec_id long, score double")
    )
    return best(found.dropDuplicates(["query_id", "vec_id"]), k, ascending=True)
