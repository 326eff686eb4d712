"""Hard negatives for contrastive training, found exactly with packed R-trees.

A hard negative of an anchor and its positive has another label and is nearly,
but not quite, as similar to the anchor as the positive is.

Vectors are packed by sort-tile-recursive: Spark cuts them into tiles by label
and first component, then each tile is cut by the next components in turn, down
to leaves of one label.  A tile's leaves and the boxes around them form a small
R-tree.  From a box follows an interval for the inner product with an anchor,
component by component.  Each tile is searched for a block of anchors at a time,
the most promising box first; boxes outside an anchor's window of scores, or
strictly below its k-th best score so far, are not opened.

Each tile and block of anchors is one group of bounded size in the shuffle, so
neither a common label nor a common vector burdens one task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtally.llm.columns import cut

# Components of all vectors in a tile, and of all anchors in a block, on average.
TILE_VALUES = 1 << 19
# Vectors in a leaf at most, slices that each further component is cut into, and children of a box.
LEAF = 128
SLICES = 4
CHILDREN = 8
NOBODY = np.iinfo(np.int64).max


def _usable(embeddings: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, x`` once per id, components as whole numbers."""
    vector = F.col("embedding").cast("array<double>")
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = embeddings.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(vector) > 0) & ~bad)
    whole = F.transform(vector, lambda x: F.floor(x * scale).cast("double"))
    least = rows.groupBy("vec_id").agg(F.min(F.struct(whole.alias("x"), "label")).alias("row"))
    return least.select("vec_id", F.col("row.label").cast("string").alias("label"), "row.x")


def _leaves(x: np.ndarray, rows: np.ndarray, axis: int) -> Iterator[np.ndarray]:
    """``rows`` cut by one component after another until each part is a leaf."""
    if len(rows) <= LEAF:
        yield rows
        return
    order = rows[np.argsort(x[rows, axis % x.shape[1]], kind="stable")]
    for part in np.array_split(order, min(SLICES, -(-len(rows) // LEAF))):
        yield from _leaves(x, part, axis + 1)


def _packed(vectors: DataFrame, width: int, tiles: int) -> DataFrame:
    """A row for each leaf: ``tile, at`` (its place in the tile), ``label, ids, x, low, high``."""

    def leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"vec_id": [], "label": [], "x": []}), *batches])
        if not len(rows):
            return
        x, ids = _matrix(rows.x, width), rows.vec_id.to_numpy(np.int64)
        out = []
        for label, own in rows.reset_index().groupby("label").indices.items():
            for leaf in _leaves(x, own, 1):
                part = x[leaf]
                out.append((label, *(a.tobytes() for a in (ids[leaf], part, part.min(0), part.max(0)))))
        out = pd.DataFrame(out, columns=["label", "ids", "x", "low", "high"])
        yield out.assign(tile=TaskContext.get().partitionId(), at=range(len(out)))[["tile", "at", *out.columns]]

    first = F.get("x", F.lit(0))
    dealt = vectors.repartitionByRange(tiles, F.col("label"), first, F.col("vec_id"))
    return dealt.mapInPandas(leaves, "tile int, at int, label string, ids binary, x binary, low binary, high binary")


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row per vector, shorter ones filled with zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


class _Tree:
    """The boxes over the leaves of a tile, level by level; the children of a box stand together."""

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self.levels = [(low, high)]
        while len(low) > CHILDREN:
            starts = np.arange(0, len(low), CHILDREN)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.levels.append((low, high))

    def bounds(self, level: int, start: int, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest product of each anchor with anything in the boxes from ``start`` on."""
        low, high = (a[start : start + CHILDREN].T for a in self.levels[level])
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return up @ low + down @ high, up @ high + down @ low


def search_tile(leaves, anchors, anchor_ids, anchor_labels, owner, low, high, k: int, same_label: bool):
    """Windows, vector ids and scores of the ``k`` best vectors in each window, ties to smaller ids.

    ``leaves`` has ``label, ids, x`` and the box of each leaf.  Window ``w`` is
    for the anchor ``owner[w]``, and takes scores from ``low[w]`` to ``high[w]``.
    With ``same_label``, only other vectors of the anchor's label count, else
    only those of other labels.  Products are exact below 2**53.
    """
    tree = _Tree(np.stack([leaf[3] for leaf in leaves]), np.stack([leaf[4] for leaf in leaves]))
    scores, ids = np.full((len(owner), k), -np.inf), np.full((len(owner), k), NOBODY)
    queue = []

    def push(level: int, start: int) -> None:
        least, most = tree.bounds(level, start, anchors)
        for i in range(most.shape[1]):
            heapq.heappush(queue, (-most[:, i].max(), level, start + i, least[:, i], most[:, i]))

    push(len(tree.levels) - 1, 0)
    while queue:
        _, level, box, least, most = heapq.heappop(queue)
        open_ = (most[owner] >= np.maximum(low, scores[:, -1])) & (least[owner] <= high)
        if level:
            if open_.any():
                push(level - 1, box * CHILDREN)
            continue
        label, own_ids, x = leaves[box][:3]
        windows = np.flatnonzero(open_ & ((anchor_labels[owner] == label) == same_label))
        if not len(windows):
            continue
        asked, row = np.unique(owner[windows], return_inverse=True)
        product = (anchors[asked] @ x.T)[row]
        bar, bar_id = scores[windows, -1:], ids[windows, -1:]
        fits = (product >= low[windows, None]) & (product <= high[windows, None])
        fits &= (product > bar) | ((product == bar) & (own_ids < bar_id))
        fits &= own_ids != anchor_ids[owner[windows], None]
        w, v = np.nonzero(fits)
        changed = np.unique(w)
        # What the windows had and what is new, best first.
        at = np.concatenate([np.repeat(changed, k), w])
        score = np.concatenate([scores[windows[changed]].ravel(), product[w, v]])
        number = np.concatenate([ids[windows[changed]].ravel(), own_ids[v]])
        order = np.lexsort((number, -score, at))
        starts = np.searchsorted(at[order], changed)
        best = order[starts[:, None] + np.arange(k)]
        scores[windows[changed]], ids[windows[changed]] = score[best], number[best]
    w, rank = np.nonzero(ids != NOBODY)
    return w, ids[w, rank], scores[w, rank]


def _search(leaves: DataFrame, tiles: int, asked: DataFrame, blocks: int, width: int, k: int, same_label: bool) -> DataFrame:
    """``anchor_id, positive_id, positive_score, vec_id, score, rank`` for anchors with ``windows``."""
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    leaves = leaves.withColumn("block", every(blocks))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("tile", every(tiles))

    def searched(tile: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        columns = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]
        if not len(tile) or not len(block):
            return pd.DataFrame({c: [] for c in columns}, dtype="int64")
        read = lambda data: np.frombuffer(data, np.float64).reshape(-1, width)
        packed = [
            (r.label, np.frombuffer(r.ids, np.int64), read(r.x), read(r.low)[0], read(r.high)[0])
            for r in tile.sort_values("at").itertuples()
        ]
        windows = [(i, w["id"], w["score"], w["low"], w["high"]) for i, own in enumerate(block.windows) for w in own]
        owner, positive, positive_score, low, high = map(np.array, zip(*windows))
        anchor_ids = block.vec_id.to_numpy()
        w, found, score = search_tile(
            packed, _matrix(block.x, width), anchor_ids, block.label.to_numpy(), owner, low, high, k, same_label
        )
        values = (anchor_ids[owner[w]], positive[w], positive_score[w], found, score.astype(np.int64))
        return pd.DataFrame(dict(zip(columns, values)))

    found = leaves.groupBy("tile", "block").cogroup(asked.groupBy("tile", "block")).applyInPandas(
        searched, "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(
    embeddings: DataFrame,
    anchors: str,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``embeddings`` has ``vec_id, embedding, label``; ``anchors`` is a condition
    on ``vec_id``.  A score is the inner product with the anchor, every component
    x taken as floor(``scale`` * x).  An anchor's positives are its best other
    vectors of the same label.  Each has as negatives the best vectors of other
    labels that score between ``window`` percent of the positive's score.
    Higher scores come first, ties by smaller ``vec_id``; where there are fewer,
    all are returned.

    Rows without id or label take no part, nor do null or empty vectors and
    those with a null or non-finite component.  Of rows with the same id, the
    least one by its components and label counts.  Shorter vectors are filled
    with zeros.
    """
    vectors = cut(_usable(embeddings, scale))
    size = vectors.agg(F.count("*").alias("n"), F.max(F.size("x")).alias("width")).first()
    width = size["width"] or 1
    leaves = cut(_packed(vectors, width, -(-size["n"] * width // TILE_VALUES) or 1))
    tiles = (leaves.agg(F.max("tile")).first()[0] or 0) + 1
    asked = vectors.filter(anchors)
    blocks = -(-asked.count() * width // TILE_VALUES) or 1

    def window_of(number, score, low, high):
        return F.struct(number.alias("id"), score.alias("score"), low.cast("double").alias("low"), high.cast("double").alias("high"))

    zero, end = F.lit(0).cast("long"), F.lit(float("inf"))
    found = _search(leaves, tiles, asked.withColumn("windows", F.array(window_of(zero, zero, -end, end))), blocks, width, positives, True)
    low, high = F.ceil(F.col("score") * window[0] / F.lit(100)), F.floor(F.col("score") * window[1] / F.lit(100))
    windows = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(window_of(F.col("vec_id"), F.col("score"), low, high)).alias("windows")
    )
    found = _search(leaves, tiles, asked.join(cut(windows), "vec_id"), blocks, width, negatives, False)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
