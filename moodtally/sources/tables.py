"""Declared schemas and readers for the service's tables.

Every read names its schema, so no job pays for (or depends on) type
inference, and a missing column fails at planning time instead of silently
becoming null.  Tables are Parquet files or folders named ``<table>.parquet``
under one data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# A feed status as delivered: nested text and author.
STATUS_SCHEMA = T.StructType(
    [
        T.StructField("status_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField(
            "extended_tweet",
            T.StructType([T.StructField("full_text", T.StringType())]),
        ),
        T.StructField(
            "user",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("screen_name", T.StringType()),
                ]
            ),
        ),
    ]
)

# The labelled emotion corpus.
CORPUS_SCHEMA = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

# Labelled rows that arrive after the corpus, with the time of labelling.
ADDITIONS_SCHEMA = T.StructType(
    CORPUS_SCHEMA.fields + [T.StructField("labelled_at", T.TimestampType())]
)

# Text lines forwarded by the relay.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_seq", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# Keyword subscriptions: a result key and the query as typed.
SUBSCRIPTIONS_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

# Tallies stored by earlier sessions; counts are kept as text.
TALLY_STORE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("stored_count", T.StringType()),
    ]
)

# Monitoring sessions; one that still runs has no end.
TALLY_SESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
    ]
)

# What each batch of a session counted.
TALLY_BATCHES_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)

SCHEMAS = {
    "statuses": STATUS_SCHEMA,
    "emotion_corpus": CORPUS_SCHEMA,
    "corpus_additions": ADDITIONS_SCHEMA,
    "relay_lines": LINES_SCHEMA,
    "subscriptions": SUBSCRIPTIONS_SCHEMA,
    "tally_store": TALLY_STORE_SCHEMA,
    "tally_sessions": TALLY_SESSIONS_SCHEMA,
    "tally_batches": TALLY_BATCHES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Tables whose rows feed CPU-heavy steps (tokenizing, routing, scoring).
WIDE_TABLES = ("statuses", "emotion_corpus", "corpus_additions", "relay_lines")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema.

    Text tables are spread over the session's parallelism when their files
    give fewer splits than that (a table in one row group is one task); a
    large table already has more splits and is left as it is.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return spread(df) if name in WIDE_TABLES else df


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over ``partitions`` (default: the session's
    parallelism) only when it has fewer partitions than that."""
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


# Spark reads a missing CSV field as this text and then as null.  With its
# default, the empty text, quoted empty texts would become null too.
NO_VALUE = "\0"


def read_corpus_csv(spark: SparkSession, path: str, schema=CORPUS_SCHEMA, multi_line: bool = True) -> DataFrame:
    """Read a labelled corpus kept as CSV with a header row.

    Quoted fields may span lines and use doubled quotes for a literal quote,
    as spreadsheet exports write them; ``""`` is an empty text and nothing at
    all is null.  A file with fields that span lines is read by one task, so
    keep a large corpus in many files, or set ``multi_line`` to False if no
    field spans lines.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("nullValue", NO_VALUE)
        .csv(path)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Read one table as a stream of Parquet files.

    ``data_dir`` may hold the table as a single ``<name>.parquet`` file beside
    other tables (the file is picked by name) or as a folder
    ``<name>.parquet/`` that producers keep appending files to.  A single
    file is one task per micro-batch, so with ``partitions`` its batches are
    spread round-robin over that many tasks; a folder's batches already split
    by file and are left as they are.
    """
    df = _stream_table(spark, data_dir, name, max_files_per_trigger)
    if partitions and not _is_dir(spark, table_path(data_dir, name)):
        return df.repartition(partitions)
    return df


def _stream_table(spark, data_dir, name, max_files_per_trigger):
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    from moodtally.session import path_exists

    if _is_dir(spark, path):
        return reader.parquet(path)
    reader = reader.option("pathGlobFilter", f"{name}.parquet")
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    return reader.parquet(data_dir)


def stream_folder(
    spark: SparkSession,
    path: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a folder of Parquet files of table ``name`` as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
