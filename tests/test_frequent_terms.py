"""Frequent words of a stream stay within the error that the sketches promise."""

from collections import Counter

from pyspark.sql import functions as F

from moodtally.operators.sketches import count_frequent, frequent_items, merge_frequent
from moodtally.sources.tables import SCHEMAS
from moodtally.streaming import jobs as J

TRACKED = 384  # 512 places
SHARE = 0.02


def _terms(spark, start, n):
    """Few frequent terms among many rare ones."""
    number = F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(F.floor(F.sqrt(F.col("id") % 400)))
    return spark.range(start, start + n).select(F.concat(F.lit("t"), number.cast("string")).alias("term"))


def test_merged_sketches_miss_no_frequent_item(spark):
    feeds = [_terms(spark, 0, 40_000), _terms(spark, 500_000, 20_000)]
    sketches = merge_frequent(count_frequent(feeds[0], "term", tracked=TRACKED).unionByName(count_frequent(feeds[1], "term", tracked=TRACKED)), TRACKED)
    true = Counter(r.term for feed in feeds for r in feed.collect())
    found = {r.term: r.n_est for r in frequent_items(sketches, SHARE).collect()}
    error = 3.5 / 512 * 60_000
    assert len(true) > 10 * TRACKED
    assert {t for t, n in true.items() if n >= SHARE * 60_000} <= set(found)
    assert all(abs(n - true[t]) <= error for t, n in found.items())


def test_counts_go_on_over_batches_and_restarts(spark, scratch):
    def land(texts):
        rows = spark.createDataFrame([(t,) for t in texts], "text string")
        columns = [F.col("text") if f.name == "text" else F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["statuses"].fields]
        rows.coalesce(1).select(*columns).write.mode("append").parquet(f"{scratch}/in")

    def run():
        stream = spark.readStream.schema(SCHEMAS["statuses"]).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
        return J.start_term_sketches(stream, f"{scratch}/out", f"{scratch}/checkpoint").wait()

    land(["rain Rain", None, ""])
    land(["sun"])
    run()
    land(["rain, sun rain"])
    found = frequent_items(J.term_sketches(spark, run()), 0.01).collect()
    assert sorted(tuple(r) for r in found) == [("rain", 4), ("sun", 2)]


def test_no_words_give_no_rows(spark):
    empty = spark.createDataFrame([], "term string")
    assert frequent_items(count_frequent(empty, "term"), SHARE).count() == 0
