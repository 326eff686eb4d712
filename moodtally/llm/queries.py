"""The operators of this package applied to the tables of a data folder.

Each function takes a session and the folder, and reads whole tables from it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtally.llm import (
    archives, inner_product, nearest, packing, pieces, quality, recurring_lines, repetitions, secrets, similar_documents,
    surrogates, url_filter,
)
from moodtally.llm.columns import cut
from moodtally.session import run_dir

# Stands in for the secret of a real run, which callers pass to the operator.
SURROGATE_KEY = "not a secret"


# A made-up policy for the hosts of the pages.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, by a model that never saw a third of the labels."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = _table(spark, data_dir, "labels").filter(~held_out)
    model = quality.fit(documents, labels)
    return documents.select(
        "doc_id", held_out.alias("held_out"), quality.quality_score("text", model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    embeddings = _table(spark, data_dir, "embeddings")
    return nearest.nearest(embeddings, embeddings.filter("vec_id % 100 = 0"), k=10)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    packed = packing.pack(_table(spark, data_dir, "documents"), length=2048)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the URLs of all pages, by ``URL_RULES``."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every possible secret in the documents with its probability of being one."""
    found = cut(secrets.candidates(_table(spark, data_dir, "documents")))
    model = secrets.fit(secrets.label_by_form(found))
    return secrets.score(found, model).withColumn("is_secret", F.col("probability") >= 0.5)


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether decoding gives its text back."""
    documents = _table(spark, data_dir, "documents")
    return pieces.encode_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def largest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector, components as integers."""
    embeddings = _table(spark, data_dir, "embeddings")
    return inner_product.largest_products(embeddings, embeddings.filter("vec_id % 50 = 0"), k=5)


def clean_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return recurring_lines.drop_recurring_lines(_table(spark, data_dir, "documents"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    groups = similar_documents.similar_groups(_table(spark, data_dir, "documents"), words=4, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id")


def replace_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates in place of personal data, none of which stands for two entities."""
    documents = _table(spark, data_dir, "documents")
    replaced = surrogates.replace_personal_data(documents.select("doc_id", "text"), SURROGATE_KEY)
    collision = surrogates.surrogate_collisions(replaced).first()
    if collision:
        raise ValueError(f"{collision.n} entities share the surrogate {collision.surrogate}")
    return replaced


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives, each payload once, and what the archives say of each page."""
    pages = _table(spark, data_dir, "pages")
    path = run_dir(spark, "archives")
    archives.write_archives(pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").alias("payload")), path)
    number = lambda name: F.regexp_extract(name, r"^<urn:record:(-?\d+)>$", 1).cast("long")
    return archives.read_chunks(spark, path, with_data=False).filter("last").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )


def describe_repetitions(documents: DataFrame) -> DataFrame:
    """``doc_id``, the longest run of each text, and digests of all its runs and of the text without repetitions."""
    found = repetitions.collapse_repetitions(documents.select("doc_id", "text"), least=12)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    # Of the longest runs, the first one with the least period.
    order = F.transform("runs", lambda r: F.struct((-r["length"]).alias("a"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    return found.withColumn("longest", F.array_min(order)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
