"""Deterministic hash split.

``DataFrame.randomSplit`` depends on how the input is partitioned, so the same
corpus can give a different test set on another cluster size.  Hashing the row
id with a seed gives the same 80/20 assignment everywhere, and rows with the
same id always land on the same side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_bucket(id_col="tweet_id", seed: int = 100) -> Column:
    """Bucket 0..99 of a row: the first 8 hex digits of md5('<seed>:<id>') mod 100."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def split_name(bucket: Column, train_percent: int = 80) -> Column:
    """'train' for buckets below ``train_percent``, else 'test'."""
    return F.when(bucket < train_percent, F.lit("train")).otherwise(F.lit("test"))
