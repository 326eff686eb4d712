"""Reading vectors for the searches of this package."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(embeddings: DataFrame, zero: bool) -> DataFrame:
    """``vec_id, embedding`` once per id, components as doubles.

    Left out are null ids, null vectors, those with a null or non-finite
    component, and with ``zero`` false those without any component but zeros.
    If an id occurs with several vectors, the least one by its components counts.
    """
    x = F.col("embedding")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(
        F.col("vec_id").isNotNull() & x.isNotNull() & ~bad
    )
    if not zero:
        rows = rows.filter(F.exists(x, lambda v: v != 0))
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def matrix(vectors: pd.Series) -> np.ndarray:
    """One row per vector."""
    return np.stack(vectors.to_numpy()) if len(vectors) else np.zeros((0, 0))


def best(found: DataFrame, k: int, ascending: bool) -> DataFrame:
    """The ``k`` best rows of each ``query_id`` by ``score``, ties to smaller ``vec_id``, with their ``rank``."""
    order = F.col("score").asc() if ascending else F.col("score").desc()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
