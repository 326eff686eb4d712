"""Text-line and JSON sources and sinks.

A relay forwards one cleaned post per UTF-8 line.  Lines are split on LF
only: a carriage return inside a post stays in the post, where Spark's
default text reader would also split on it.  Replayable file sources are the
default; ``socket`` and other formats are accepted for live relays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtally.sources.tables import STATUS_SCHEMA

LINE_SEP = "\n"


def read_lines(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "text",
    stream: bool = True,
    **options,
) -> DataFrame:
    """Lines as ``line`` with the time they ``arrived_at``, as the stream jobs take them.

    For ``text`` the separator is LF only.  Sources without a time column get
    the processing time of their micro-batch.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.format(fmt)
    if fmt == "text":
        reader = reader.option("lineSep", LINE_SEP)
    for k, v in options.items():
        reader = reader.option(k, v)
    df = reader.load(path) if path is not None else reader.load()
    arrived = F.col("timestamp") if "timestamp" in df.columns else F.current_timestamp()
    return df.select(F.col("value").alias("line"), arrived.alias("arrived_at"))


def write_lines(df: DataFrame, path: str, content_col: str = "content", mode: str = "append") -> None:
    """Write one LF-terminated UTF-8 line per row (batch)."""
    df.select(F.col(content_col).alias("value")).write.mode(mode).option("lineSep", LINE_SEP).text(path)


def read_statuses(
    spark: SparkSession, path: str, fmt: str = "json", stream: bool = True, **options
) -> DataFrame:
    """Feed statuses with the declared nested schema (JSON lines by default)."""
    reader = (spark.readStream if stream else spark.read).schema(STATUS_SCHEMA).format(fmt)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def parse_statuses(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Statuses from JSON text records (e.g. a message queue's value)."""
    parsed = F.from_json(F.col(value_col).cast("string"), STATUS_SCHEMA)
    return records.select(parsed.alias("s")).select("s.*")
