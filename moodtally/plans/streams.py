"""Streaming jobs over a data folder, run to the end of the available input.

Each function takes ``(spark, data_dir)``, starts its Structured Streaming
query on ``statuses`` or ``relay_lines`` with a fresh checkpoint under the
session's work dir, waits for the bounded input to drain (``availableNow``)
and returns the job's final result as a batch DataFrame read back from its
sink.  The ``start_*`` functions in ``moodtally.streaming.jobs`` return at
once and are what a long-running service calls.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtally.functions.json import WINDOW_COUNT, window_count_record
from moodtally.operators import naive_bayes as NB
from moodtally.operators import posts as P
from moodtally.operators import tally as TL
from moodtally.operators.phrases import phrase_index
from moodtally.operators.sketches import frequent_items
from moodtally.plans import feed, training
from moodtally.session import modified_at, run_dir, stable_dir, write_table
from moodtally.sources import models
from moodtally.sources import tally_history as TH
from moodtally.sources import tally_store as TS
from moodtally.sources.lines import read_lines
from moodtally.sources.tables import read_table, stream_table, table_path
from moodtally.streaming import jobs as J
from moodtally.streaming.sinks import exists, read_partitions

def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table as a stream whose micro-batches use all task slots."""
    return stream_table(spark, data_dir, name, partitions=spark.sparkContext.defaultParallelism)


def subscription_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploded, size-checked subscription terms for routing."""
    return P.term_index(P.subscription_terms(read_table(spark, data_dir, "subscriptions")))


def subscription_sets(spark: SparkSession, data_dir: str) -> P.TermSets:
    """The term sets of all subscriptions, for counting by sets instead of keys."""
    terms = P.subscription_terms(read_table(spark, data_dir, "subscriptions"))
    # Every batch reads them.
    return P.term_sets(terms, keep=lambda table: write_table(spark, table, "term-sets"))


# ---------------------------------------------------------------- monitoring


def run_monitor(spark: SparkSession, data_dir: str, statuses: DataFrame | None = None, index=None) -> J.Run:
    """Start the keyed monitoring job and wait for the input to drain."""
    model = training.load_or_train(spark, data_dir)
    base = run_dir(spark, "monitor")
    stream = statuses if statuses is not None else _stream(spark, data_dir, "statuses")
    run = J.start_monitor(
        stream,
        index if index is not None else subscription_sets(spark, data_dir),
        model,
        f"{base}/tally",
        f"{base}/checkpoint",
    )
    return run.wait()


def monitor_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and predicted class: matched deliveries of the whole feed."""
    run = run_monitor(spark, data_dir)
    return J.session_tally(spark, run.output, run.session_id)


def monitor_phrase_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and predicted class: deliveries with all words of one of the
    key's phrases, and how many hold them as typed."""
    model = training.load_or_train(spark, data_dir)
    index = phrase_index(read_table(spark, data_dir, "subscriptions"), NB.model_vocabulary(model))
    base = run_dir(spark, "monitor-phrases")
    run = J.start_phrase_monitor(_stream(spark, data_dir, "statuses"), index, model, f"{base}/tally", f"{base}/checkpoint").wait()
    return J.summed_counts(spark, run, f"{J.TALLY_SCHEMA}, n_phrase bigint", ["n", "n_phrase"])


def feed_vocabulary(spark: SparkSession, data_dir: str, share: float = 0.0001) -> DataFrame:
    """Words that make up at least ``share`` of the feed, and whether the model's vocabulary has them.

    Many frequent words that it lacks are a sign to retrain.
    """
    base = run_dir(spark, "feed-vocabulary")
    run = J.start_term_sketches(_stream(spark, data_dir, "statuses"), f"{base}/out", f"{base}/checkpoint").wait()
    known = training.fit_vocabulary(spark, data_dir).select("term", F.lit(True).alias("known"))
    found = frequent_items(J.term_sketches(spark, run), share)
    return found.join(F.broadcast(known), "term", "left").select("term", "n_est", F.coalesce("known", F.lit(False)).alias("known"))


def tally_batch_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-batch tally partitions a monitoring run wrote."""
    run = run_monitor(spark, data_dir)
    return read_partitions(spark, run.output, J.TALLY_SCHEMA, run.session_id).select(
        "session_id", "batch_id", "key", "predicted_sentiment", "n"
    )


def start_monitoring(
    spark: SparkSession,
    data_dir: str,
    key: str,
    query: str,
    tally_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    register: str | None = None,
) -> J.Run:
    """Start monitoring the feed for one key and typed query; returns at once.

    The key and query are data: they are tokenized by Spark and never run or
    read as a command.  A model that has to be trained first is trained by the
    job.  With the folder ``register`` the job always uses the newest model
    there (see ``moodtally.sources.models``).
    """
    model = models.in_use(spark, lambda: training.load_or_train(spark, data_dir), register)
    request = spark.createDataFrame([(key, query)], "key string, query string")
    # One request: the index holds at most that query's tokens.
    index = P.term_index(P.subscription_terms(request), check_size=False)
    return J.start_monitor(
        _stream(spark, data_dir, "statuses"),
        index,
        model,
        tally_path,
        checkpoint,
        trigger=trigger,
    )


def start_monitoring_for_key(
    spark: SparkSession, data_dir: str, key: str | None = None, query: str | None = None
) -> DataFrame:
    """Monitor one subscription and return its tally once the input drains.

    Without explicit parameters the most recent subscription request of the
    subscriptions table is used.
    """
    if key is None:
        latest = (
            read_table(spark, data_dir, "subscriptions")
            .orderBy(F.desc("requested_at"), F.asc("key"))
            .select("key", "query")
            .first()
        )
        key, query = latest.key, latest.query
    base = run_dir(spark, "monitor-key")
    run = start_monitoring(spark, data_dir, key, query, f"{base}/tally", f"{base}/checkpoint")
    run.wait()
    return J.session_tally(spark, run.output, run.session_id).where(F.col("key") == key)


def stream_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming count of matched deliveries (and distinct statuses) per key."""
    base = run_dir(spark, "match-counts")
    run = J.start_match_counts(
        _stream(spark, data_dir, "statuses"),
        subscription_index(spark, data_dir),
        f"{base}/out",
        f"{base}/checkpoint",
    ).wait()
    return J.match_counts(spark, run)


_WINDOW = "window_start timestamp, window_end timestamp"
_CLASS_WINDOW = f"{_WINDOW}, predicted_sentiment string, n bigint"


def _counts(spark: SparkSession, name: str, rows: DataFrame, count, schema: str, values=("n",)) -> DataFrame:
    """Count a stream batch by batch until it drains, and add the counts up."""
    base = run_dir(spark, name)
    run = J.start_batch_counts(rows, count, f"{base}/out", f"{base}/checkpoint").wait()
    return J.summed_counts(spark, run, schema, list(values))


def key_window_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched deliveries per key in 20 s arrival windows sliding by 10 s (streaming)."""
    index = subscription_index(spark, data_dir)
    return _counts(
        spark,
        "key-windows",
        _stream(spark, data_dir, "statuses"),
        lambda batch: J.key_window_matches(batch, index),
        f"key string, {_WINDOW}, n bigint",
    )


def key_window_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscription key: predicted classes of matched deliveries in 20 s
    arrival windows sliding by 10 s.

    Batches write counts per term set.  They are dealt out by window before they
    become counts per key, so that the many rows of keys are never shuffled.
    """
    model = training.load_or_train(spark, data_dir)
    sets = subscription_sets(spark, data_dir)
    base = run_dir(spark, "key-class-windows")
    count = lambda batch: J.key_class_windows(batch, sets, model)
    run = J.start_batch_counts(_stream(spark, data_dir, "statuses"), count, f"{base}/out", f"{base}/checkpoint").wait()
    rows = read_partitions(spark, run.output, f"key string, {_CLASS_WINDOW}", run.session_id).drop("session_id", "batch_id")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return sets.per_key(rows.repartition(parts, "window_start"))


def event_time_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly per-key class counts by posting time, each status once, late ones dropped (streaming)."""
    base = run_dir(spark, "event-time")
    horizon = 3600
    sets = subscription_sets(spark, data_dir)
    start = lambda: J.start_event_time_counts(
        _stream(spark, data_dir, "statuses"),
        sets,
        training.load_or_train(spark, data_dir),
        base,
        f"{base}/checkpoint",
        horizon,
    ).wait()
    # The table has an end: a tick far behind it makes the job give out what it still holds.
    J.tick(spark, start(), base, 4 * horizon)
    run = start()
    return sets.per_key(J.event_time_counts(read_partitions(spark, run.output, J.EVENT_SCHEMA, run.session_id)))


def dedup_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """First delivery of every status, written to a de-duplicated table."""
    base = run_dir(spark, "status-dedup")
    run = J.start_status_dedup(stream_table(spark, data_dir, "statuses"), f"{base}/out", f"{base}/checkpoint").wait()
    schema = "status_id bigint, created_at timestamp, received_at timestamp, user_id bigint, content string"
    rows = read_partitions(spark, run.output, schema, run.session_id)
    return J.first_arrivals(rows.drop("session_id", "batch_id"), "status_id", "received_at")


def relay_status_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer: every delivery's cleaned text written as LF-terminated lines,
    read back with LF as the only separator."""
    return read_lines(spark, _relay(spark, data_dir), stream=False).select(F.col("line").alias("content"))


def _relay(spark: SparkSession, data_dir: str) -> str:
    """Write the feed's texts as lines; returns their folder."""
    base = run_dir(spark, "relay")
    lines = J.status_lines(_stream(spark, data_dir, "statuses"))
    J.start_file_sink(lines, f"{base}/lines", f"{base}/checkpoint", fmt="text", lineSep="\n").wait()
    return f"{base}/lines"


def classify_relayed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole relay: the feed's texts written as lines, read back as a
    stream, classified and counted per predicted class."""
    model = training.load_or_train(spark, data_dir)
    lines = read_lines(spark, _relay(spark, data_dir))
    count = lambda batch: J.running_class_totals(batch, model)
    return _counts(spark, "relayed", lines, count, "predicted_sentiment string, n bigint")


# ---------------------------------------------------------------- lines


def dedup_relay_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per relay line position; repeated sends dropped (streaming,
    state bounded to the last ten minutes of arrivals)."""
    base = run_dir(spark, "line-dedup")
    run = J.start_line_dedup(stream_table(spark, data_dir, "relay_lines"), f"{base}/out", f"{base}/checkpoint").wait()
    rows = read_partitions(spark, run.output, "line_seq bigint, arrived_at timestamp, line string", run.session_id)
    return J.first_arrivals(rows.drop("session_id", "batch_id"), "line_seq", "arrived_at")


def line_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and blank lines per 20 s arrival window sliding by 10 s (streaming)."""
    lines = stream_table(spark, data_dir, "relay_lines")
    schema = f"{_WINDOW}, n bigint, n_blank bigint"
    return _counts(spark, "line-windows", lines, J.line_window_counts, schema, ["n", "n_blank"])


def window_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted classes of relay lines per 20 s window sliding by 10 s (streaming)."""
    model = training.load_or_train(spark, data_dir)
    count = lambda batch: J.class_window_counts(batch, model, J.WINDOW, J.SLIDE)
    return _counts(spark, "class-windows", _stream(spark, data_dir, "relay_lines"), count, _CLASS_WINDOW)


def publish_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window's class counts written as JSON records, and read back as counts."""
    path = f"{run_dir(spark, 'window-records')}/records"
    windows = window_sentiment_counts(spark, data_dir)
    windows.select("window_start", window_count_record("predicted_sentiment", "n").alias("record")).write.json(path)
    stored = spark.read.schema("window_start timestamp, record string").json(path)
    read = stored.withColumn("r", F.from_json("record", WINDOW_COUNT))
    name, count = (F.col("r").getField(f.name) for f in WINDOW_COUNT.fields)
    return read.select("window_start", "record", name.alias("predicted_sentiment"), count.alias("n"))


def tumbling_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted classes of relay lines per 10 s arrival interval (streaming)."""
    model = training.load_or_train(spark, data_dir)
    count = lambda batch: J.class_window_counts(batch, model, J.SLIDE, None)
    return _counts(spark, "class-tumbling", _stream(spark, data_dir, "relay_lines"), count, _CLASS_WINDOW)


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals of predicted classes over the relay stream, each line once."""
    model = training.load_or_train(spark, data_dir)
    count = lambda batch: J.running_class_totals(batch, model)
    schema = "predicted_sentiment string, n bigint"
    return _counts(spark, "running-totals", _stream(spark, data_dir, "relay_lines"), count, schema)


def running_totals_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals made by adding every sliding window's counts (each line twice)."""
    windows = window_sentiment_counts(spark, data_dir)
    return windows.groupBy("predicted_sentiment").agg(F.sum("n").cast("bigint").alias("n"))


def score_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every relay line classified with the saved model (streaming, file sink)."""
    model = training.load_or_train(spark, data_dir)
    scored = J.scored_lines(_stream(spark, data_dir, "relay_lines"), model).select(
        "line_seq", "arrived_at", "predicted_sentiment", "confidence"
    )
    base = run_dir(spark, "scored-lines")
    J.start_file_sink(scored, f"{base}/out", f"{base}/checkpoint").wait()
    return spark.read.parquet(f"{base}/out")


def bounded_micro_batch_run(
    spark: SparkSession, data_dir: str, every: str = "10 seconds", timeout_seconds: float = 300
) -> DataFrame:
    """The line-stream window job in 10 s micro-batches for at most 300 s.

    Stops early once the input is drained.  Returns the window counts the
    run produced.
    """
    model = training.load_or_train(spark, data_dir)
    base = run_dir(spark, "bounded-run")
    run = J.start_batch_counts(
        _stream(spark, data_dir, "relay_lines"),
        lambda batch: J.class_window_counts(batch, model, J.WINDOW, J.SLIDE),
        f"{base}/out",
        f"{base}/checkpoint",
        trigger={"processingTime": every},
    )
    J.run_bounded(run, timeout_seconds)
    return J.summed_counts(spark, run, _CLASS_WINDOW, ["n"])


# ---------------------------------------------------------------- tallies


def _store_root(spark: SparkSession, data_dir: str) -> str:
    """Publish the stored tallies (counts parsed) as the first version of a
    key-bucketed, versioned store."""
    root = run_dir(spark, "tally-store")
    TS.publish(spark, TL.stored_tallies(feed.tally_store(spark, data_dir)), root)
    return root


def _kept_store(spark: SparkSession, data_dir: str) -> str:
    """The store made from the stored tallies as they are now."""
    changed = modified_at(spark, table_path(data_dir, "tally_store"))
    root = stable_dir(spark, "tally-store", training.data_id(data_dir), str(changed))
    if TS.current_version(spark, root) is None:
        TS.publish(spark, TL.stored_tallies(feed.tally_store(spark, data_dir)), root)
    return root


def tally_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored tallies after the batches of all finished sessions are folded in.

    Batches of sessions that still run stay as they are.
    """
    root = _store_root(spark, data_dir)
    finished = read_table(spark, data_dir, "tally_sessions").where("ended_at is not null").select("session_id")
    batches = read_table(spark, data_dir, "tally_batches").join(finished, "session_id", "left_semi")
    TS.merge_sessions(spark, root, TL.without_replays(batches))
    return TS.read_current(spark, root).select("key", "sentiment", "n")


def tally_store_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each finished session added to the stored tallies, as a version of its own, and the totals after it."""
    root = run_dir(spark, "tally-history")
    TH.write_base(spark, root, TL.stored_tallies(feed.tally_store(spark, data_dir)))
    finished = read_table(spark, data_dir, "tally_sessions").where("ended_at is not null")
    TH.fold(spark, root, finished, TL.without_replays(read_table(spark, data_dir, "tally_batches")))
    return TH.changes(spark, root)


def tally_lookup_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requested key's stored tally as one JSON object ({} if none).

    Only the buckets of the requested keys are read.  The store is made from
    the table of stored tallies when that is new or has changed; later
    lookups write nothing.
    """
    root = _kept_store(spark, data_dir)
    requested = read_table(spark, data_dir, "subscriptions").select("key").distinct()
    wanted = TS.lookup_many(spark, root, requested)
    return TL.tally_json(wanted.select("key", "sentiment", "n"), requested)


def fold_session(spark: SparkSession, store_root: str, tally_path: str, session_id: str) -> str | None:
    """Add one monitoring session's totals into the store as a new version.

    A session that wrote no tally, or that the store already holds, adds nothing.
    """
    if not exists(spark, tally_path):
        return TS.current_version(spark, store_root)
    totals = J.session_tally(spark, tally_path, session_id).withColumnRenamed(
        "predicted_sentiment", "sentiment"
    )
    return TS.merge_sessions(spark, store_root, totals.withColumn("session_id", F.lit(session_id)))


def merged_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored tallies plus this session's monitoring counts, published as a
    new version of the store (readers see old or new, never a mix)."""
    root = _store_root(spark, data_dir)
    run = run_monitor(spark, data_dir)
    fold_session(spark, root, run.output, run.session_id)
    return TS.read_current(spark, root).select("key", "sentiment", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def merge_session_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored tallies after this session's monitoring counts are folded in."""
    return merged_store(spark, data_dir)


def results_after_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tally JSON per requested key after the session is folded into the store."""
    requested = read_table(spark, data_dir, "subscriptions").select("key").distinct()
    return TL.tally_json(merged_store(spark, data_dir), requested)


def key_sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each class's share and rank within each key's monitoring tally."""
    return TL.class_shares(monitor_subscriptions(spark, data_dir))

