"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a small side may have to be broadcast.  Subscription terms and the
# vocabulary are far below this; beyond it the join falls back to a shuffle.
BROADCAST_MAX_ROWS = 1_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most one more)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    Counting the small side is one cheap job; it gives the broadcast a proven
    bound instead of trusting the table to stay small.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df
