"""Names and cuts shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moodtally.session import work_dir


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Later reads survive lost executors, and values that depend on how rows
    were dealt out (row numbers, sampled ranges) stay as they were.
    """
    work_dir(df.sparkSession)
    return df.checkpoint()
