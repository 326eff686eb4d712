"""JSON forms of count rows, for handing counts to other services."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

COUNT_ROW = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("predicted_sentiment", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


# A window's class count as the result store takes it.
WINDOW_COUNT = T.StructType(
    [
        T.StructField("predictedSentiment", T.StringType()),
        T.StructField("count(predictedSentiment)", T.LongType()),
    ]
)


def window_count_record(name: str, count: str):
    """A class name and its count as one compact JSON object."""
    values = [F.col(c).alias(f.name) for c, f in zip((name, count), WINDOW_COUNT.fields)]
    return F.to_json(F.struct(*values))


def counts_to_json(df: DataFrame, columns=("key", "predicted_sentiment", "n")) -> DataFrame:
    """One compact JSON object per count row, in column ``json``."""
    return df.select(F.to_json(F.struct(*columns)).alias("json"))


def counts_from_json(df: DataFrame, json_col: str = "json", schema: T.StructType = COUNT_ROW) -> DataFrame:
    """Count rows back from JSON text; counts become integers."""
    parsed = F.from_json(F.col(json_col), schema).alias("r")
    out = df.select(parsed).select("r.*")
    return out.withColumn("n", F.col("n").cast("bigint")) if "n" in out.columns else out
