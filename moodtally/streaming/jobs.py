"""Structured Streaming jobs of the service.

Sources are Parquet folders read with declared schemas (a producer lands feed
files; the test tables are single files picked by name).  Every job has its
own checkpoint; every sink is restart-safe:

* per-batch partitions with dynamic overwrite (tallies, window counts, running
  totals), summed on reading, so that late and out-of-order rows count;
* the built-in file sink (exactly-once through its own commit log).

The model is loaded once when a query is built and travels inside the plan;
scoring is map-only, so a micro-batch of scoring adds no shuffle.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodtally.functions.text import is_blank, tokenize
from moodtally.operators import naive_bayes as NB
from moodtally.operators import posts as P
from moodtally.operators.phrases import match_phrases
from moodtally.operators.sketches import count_frequent
from moodtally.streaming.sinks import (
    BatchPartitionWriter,
    exists,
    read_partitions,
    write_batch_partition,
)

WINDOW = "20 seconds"
SLIDE = "10 seconds"


@dataclass
class Run:
    """A started streaming query with where it keeps its output and state."""

    query: StreamingQuery
    output: str
    checkpoint: str
    session_id: str

    def wait(self, timeout: float | None = None) -> "Run":
        """Block until the query ends (bounded sources) or ``timeout`` passes."""
        if timeout is None:
            self.query.awaitTermination()
        else:
            self.query.awaitTermination(timeout)
        error = self.query.exception()
        if error is not None:
            raise RuntimeError(str(error))
        return self


def _start(writer, checkpoint: str, trigger: dict | None):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def with_window(df: DataFrame, ts_col: str, size: str, slide: str | None = None) -> DataFrame:
    """Add ``window`` (epoch-aligned, UTC) for time column ``ts_col``."""
    return df.withColumn("window", F.window(ts_col, size, slide or size))


def _window_cols():
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


# ---------------------------------------------------------------- generic


def start_batch_counts(
    rows: DataFrame,
    count: Callable[[DataFrame], DataFrame],
    output: str,
    checkpoint: str,
    session_id: str | None = None,
    trigger: dict | None = None,
    after_write=None,
) -> Run:
    """Write ``count(batch)`` of every micro-batch to a partition of its own.

    Readers sum over the partitions, so a total never depends on how rows fall
    into batches or how late they come, and no state is kept between batches.
    """
    session_id = session_id or session_for(checkpoint)
    writer = BatchPartitionWriter(output, session_id, count, after_write)
    return Run(_start(rows.writeStream.foreachBatch(writer), checkpoint, trigger), output, checkpoint, session_id)


def summed_counts(spark: SparkSession, run: Run, schema: str, values: list[str]) -> DataFrame:
    """Totals over all batches of ``run``; ``schema`` has the grouping columns and ``values``."""
    rows = read_partitions(spark, run.output, schema, run.session_id)
    keys = [c for c in rows.columns if c not in (*values, "session_id", "batch_id")]
    return rows.groupBy(*keys).agg(*[F.sum(v).cast("bigint").alias(v) for v in values])


def start_file_sink(
    df: DataFrame, output: str, checkpoint: str, fmt: str = "parquet", trigger: dict | None = None, **options
) -> Run:
    """Append rows to a folder with Spark's exactly-once file sink."""
    writer = df.writeStream.format(fmt).outputMode("append").option("path", output)
    for k, v in options.items():
        writer = writer.option(k, v)
    return Run(_start(writer, checkpoint, trigger), output, checkpoint, "")


# ---------------------------------------------------------------- monitoring


def routed_scored(statuses: DataFrame, index: DataFrame | P.TermSets, model: PipelineModel) -> DataFrame:
    """Per delivery and matching key (or term set): the predicted class of the post."""
    posts = P.flatten_statuses(statuses)
    if isinstance(index, P.TermSets):
        # Most posts have several sets, so each is classified once, before.
        scored = NB.score(model, posts.withColumn("words", tokenize("content")).drop("content"), words_col="words")
        return P.route(scored, index.index, words_col="words").drop("words")
    routed = P.route(posts, index, "content", keep_tokens=True)
    return NB.score(model, routed, "content", words_col="tokens").drop("tokens")


def session_for(checkpoint: str) -> str:
    """A session id tied to a checkpoint folder: a restart from the same
    checkpoint (whose batch ids continue) writes into the same session."""
    return uuid.uuid5(uuid.NAMESPACE_URL, checkpoint.rstrip("/")).hex


def start_monitor(
    statuses: DataFrame,
    index: DataFrame | P.TermSets,
    model: PipelineModel | Callable[[], tuple[str, PipelineModel]],
    tally_path: str,
    checkpoint: str,
    session_id: str | None = None,
    trigger: dict | None = None,
    after_write=None,
) -> Run:
    """Keyed monitoring: route, classify and tally each micro-batch.

    Each batch's (key, predicted_sentiment, n) goes to its own tally
    partition, so a replayed batch overwrites itself.  ``model`` may be a
    function that names and returns the model in use: it is asked before every
    batch, so that a running job takes up a new model, and the name stands in
    the column ``model`` of what the batch writes.  With ``TermSets`` as
    ``index``, the work per post doesn't grow with the number of keys; for a few
    keys a plain one is better, as only matches are classified.  ``after_write`` (if
    given) is called with the batch id once a batch's tally is written, for
    example to publish progress.
    """

    def counts(batch: DataFrame) -> DataFrame:
        name, current = model() if callable(model) else (None, model)
        scored = routed_scored(batch, index, current)
        counted = scored.groupBy("key", "predicted_sentiment").agg(F.count(F.lit(1)).alias("n"))
        if isinstance(index, P.TermSets):
            counted = index.per_key(counted)
        return counted.withColumn("model", F.lit(name).cast("string"))

    return start_batch_counts(statuses, counts, tally_path, checkpoint, session_id, trigger, after_write)


TALLY_SCHEMA = "key string, predicted_sentiment string, n bigint"


def session_tally(spark: SparkSession, tally_path: str, session_id: str | None = None) -> DataFrame:
    """Totals per key and class over all batch partitions of a session."""
    rows = read_partitions(spark, tally_path, TALLY_SCHEMA, session_id)
    return rows.groupBy("key", "predicted_sentiment").agg(F.sum("n").cast("bigint").alias("n"))


def start_match_counts(
    statuses: DataFrame, index: DataFrame, output: str, checkpoint: str, session_id: str | None = None, trigger=None
) -> Run:
    """Matched deliveries per key, without classifying; keeps per-batch
    (key, status_id, deliveries) so distinct statuses stay exact."""
    session_id = session_id or session_for(checkpoint)
    routed = P.route(P.flatten_statuses(statuses), index, "content")

    def pairs(batch: DataFrame) -> DataFrame:
        return batch.groupBy("key", "status_id").agg(F.count(F.lit(1)).alias("n"))

    writer = BatchPartitionWriter(output, session_id, pairs)
    query = _start(routed.writeStream.foreachBatch(writer), checkpoint, trigger)
    return Run(query, output, checkpoint, session_id)


def match_counts(spark: SparkSession, run: Run) -> DataFrame:
    rows = read_partitions(spark, run.output, "key string, status_id bigint, n bigint", run.session_id)
    return rows.groupBy("key").agg(
        F.sum("n").cast("bigint").alias("n"), F.countDistinct("status_id").alias("n_distinct")
    )


def start_phrase_monitor(
    statuses: DataFrame, index: DataFrame, model: PipelineModel, tally_path: str, checkpoint: str, trigger: dict | None = None
) -> Run:
    """Monitoring by phrases (see ``operators.phrases``): per key and class ``n``
    matching deliveries, ``n_phrase`` of them with a phrase as it was typed.

    Each delivery is classified once, whatever the number of keys it matches.
    """

    def counts(batch: DataFrame) -> DataFrame:
        posts = P.flatten_statuses(batch).select(tokenize("content").alias("tokens"))
        scored = NB.score(model, posts, words_col="tokens")
        found = match_phrases(scored, index, ["predicted_sentiment"]).groupBy("key", "predicted_sentiment")
        return found.agg(F.count("*").alias("n"), F.count_if("is_phrase").alias("n_phrase"))

    return start_batch_counts(statuses, counts, tally_path, checkpoint, trigger=trigger)


FREQUENT_TERMS = (
    "part bigint, total bigint, "
    "state struct<sketch: binary, maxItemsTracked: int, itemDataType: string, itemDataTypeDDL: string>"
)


def start_term_sketches(statuses: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> Run:
    """Count the frequent words of the feed in bounded memory.

    Spark keeps the sketches (see ``operators.sketches``) as the stream's
    state.  Each batch writes them as they are then, a few megabytes at most,
    so a job that never ends should have a trigger of an hour rather than seconds.
    """
    session_id = session_for(checkpoint)
    terms = P.flatten_statuses(statuses).select(F.explode(tokenize("content")).alias("term"))
    writer = BatchPartitionWriter(output, session_id, lambda sketches: sketches)
    stream = count_frequent(terms, "term").writeStream.outputMode("complete").foreachBatch(writer)
    return Run(_start(stream, checkpoint, trigger), output, checkpoint, session_id)


def term_sketches(spark: SparkSession, run: Run) -> DataFrame:
    """The sketches as of the last batch."""
    rows = read_partitions(spark, run.output, FREQUENT_TERMS, run.session_id)
    last = rows.agg(F.max("batch_id").alias("last")).first().last
    return rows.where(F.col("batch_id") == F.lit(last)).select("part", "state", "total")


def key_window_matches(statuses: DataFrame, index: DataFrame) -> DataFrame:
    """Matched deliveries per key in 20 s arrival windows sliding by 10 s."""
    routed = P.route(P.flatten_statuses(statuses), index, "content")
    windowed = with_window(routed, "received_at", WINDOW, SLIDE)
    return windowed.groupBy("key", "window").agg(F.count(F.lit(1)).alias("n")).select(
        "key", *_window_cols(), "n"
    )


def key_class_windows(statuses: DataFrame, index: DataFrame | P.TermSets, model: PipelineModel) -> DataFrame:
    """Per key and predicted class: matched deliveries in 20 s arrival
    windows sliding by 10 s (the live view of one subscription)."""
    scored = routed_scored(statuses, index, model)
    windowed = with_window(scored, "received_at", WINDOW, SLIDE)
    return windowed.groupBy("key", "window", "predicted_sentiment").agg(
        F.count(F.lit(1)).alias("n")
    ).select("key", *_window_cols(), "predicted_sentiment", "n")


# ---------------------------------------------------------------- lines


def line_window_counts(lines: DataFrame) -> DataFrame:
    """Lines and blank lines per 20 s arrival window sliding by 10 s."""
    windowed = with_window(lines, "arrived_at", WINDOW, SLIDE)
    return windowed.groupBy("window").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(is_blank("line"), 1)).alias("n_blank")
    ).select(*_window_cols(), "n", "n_blank")


def scored_lines(lines: DataFrame, model: PipelineModel) -> DataFrame:
    """Each relay line classified (blank lines get the prior's class)."""
    return NB.score(model, lines, "line")


def class_window_counts(
    lines: DataFrame,
    model: PipelineModel,
    size: str = WINDOW,
    slide: str | None = SLIDE,
) -> DataFrame:
    """Predicted classes per arrival window (sliding when ``slide`` < ``size``)."""
    scored = scored_lines(lines, model)
    return window_class_counts(scored, "arrived_at", size, slide)


def window_class_counts(
    scored: DataFrame,
    ts_col: str = "arrived_at",
    size: str = WINDOW,
    slide: str | None = SLIDE,
) -> DataFrame:
    """Rows per (window, predicted class) of already classified rows."""
    windowed = with_window(scored, ts_col, size, slide)
    return windowed.groupBy("window", "predicted_sentiment").agg(
        F.count(F.lit(1)).alias("n")
    ).select(*_window_cols(), "predicted_sentiment", "n")


def running_class_totals(lines: DataFrame, model: PipelineModel) -> DataFrame:
    """Running count per predicted class (state: one row per class)."""
    return scored_lines(lines, model).groupBy("predicted_sentiment").agg(
        F.count(F.lit(1)).alias("n")
    )


# ---------------------------------------------------------------- statuses


def status_lines(statuses: DataFrame) -> DataFrame:
    """Producer: the cleaned full text of every delivery that has text."""
    posts = P.flatten_statuses(statuses)
    return posts.where(F.col("content").isNotNull()).select("content")


DAY_MICROS = 86_400_000_000


def first_arrivals(rows: DataFrame, key: str, time_col: str) -> DataFrame:
    """Each key's earliest row: the writer below may write a key again after its horizon."""
    others = [c for c in rows.columns if c != key]
    return rows.groupBy(key).agg(F.min_by(F.struct(*others), time_col).alias("f")).select(key, "f.*")


class FirstArrivalWriter:
    """``foreachBatch`` de-duplication: keep each key's first arrival.

    Within a batch, the row with the smallest ``time_col`` per key wins; the
    reduction aggregates partially before its shuffle, so a key repeated in a
    third of the rows is collapsed map-side instead of landing on one task.
    Across batches, keys already written within ``horizon_seconds`` of
    arrival time are skipped.  Output is partitioned by session, arrival day
    (UTC) and batch; only the day folders the horizon touches are read back,
    and Parquet statistics on ``time_col`` skip older batches inside them, so
    the state is bounded in time however long the session runs.  Each batch
    writes its own folders, so a replay overwrites itself.
    """

    def __init__(
        self,
        path: str,
        session_id: str,
        keys: list[str],
        time_col: str,
        horizon_seconds: int = 3600,
        project=None,
    ):
        self.path = path
        self.session_id = session_id
        self.keys = keys
        self.time_col = time_col
        self.horizon = horizon_seconds
        self.project = project

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ts = F.unix_micros(self.time_col)
        span = batch.agg(F.min(ts).alias("lo"), F.max(ts).alias("hi")).first()
        if span.lo is None:
            return
        others = [c for c in batch.columns if c not in self.keys]
        firsts = batch.groupBy(*self.keys).agg(
            F.min_by(F.struct(*others), F.col(self.time_col)).alias("f")
        ).select(*self.keys, "f.*")
        if self.project is not None:
            firsts = self.project(firsts)
        firsts = firsts.withColumn(
            "arrival_day", F.floor(F.unix_micros(self.time_col) / F.lit(DAY_MICROS)).cast("bigint")
        )
        since = span.lo - self.horizon * 1_000_000
        folders = [
            f"{self.path}/session_id={self.session_id}/arrival_day={day}"
            for day in range(since // DAY_MICROS, span.hi // DAY_MICROS + 1)
        ]
        folders = [f for f in folders if exists(spark, f)]
        if folders:
            seen = (
                spark.read.option("basePath", self.path)
                .parquet(*folders)
                .where((F.col("batch_id") < batch_id) & (F.unix_micros(self.time_col) >= F.lit(since)))
                .select(*self.keys)
            )
            firsts = firsts.join(seen, self.keys, "left_anti")
        write_batch_partition(firsts, self.path, self.session_id, batch_id, between=("arrival_day",))


def _status_rows(firsts: DataFrame) -> DataFrame:
    return P.flatten_statuses(firsts).select(
        "status_id",
        "created_at",
        "received_at",
        F.col("user_id").cast("bigint").alias("user_id"),
        "content",
    )


def first_delivery_writer(path: str, session_id: str, horizon_seconds: int = 3600) -> FirstArrivalWriter:
    """First delivery of each status (smallest received_at), flattened."""
    return FirstArrivalWriter(path, session_id, ["status_id"], "received_at", horizon_seconds, _status_rows)


def start_line_dedup(
    lines: DataFrame, output: str, checkpoint: str, session_id: str | None = None, horizon_seconds: int = 600, trigger=None
) -> Run:
    """One row per relay line position, first arrival kept."""
    session_id = session_id or session_for(checkpoint)
    writer = FirstArrivalWriter(output, session_id, ["line_seq"], "arrived_at", horizon_seconds)
    query = _start(lines.writeStream.foreachBatch(writer), checkpoint, trigger)
    return Run(query, output, checkpoint, session_id)


def start_status_dedup(
    statuses: DataFrame, output: str, checkpoint: str, session_id: str | None = None, horizon_seconds: int = 3600, trigger=None
) -> Run:
    """First delivery of each status, written per batch (see first_delivery_writer)."""
    session_id = session_id or session_for(checkpoint)
    writer = first_delivery_writer(output, session_id, horizon_seconds)
    query = _start(statuses.writeStream.foreachBatch(writer), checkpoint, trigger)
    return Run(query, output, checkpoint, session_id)


EVENT_SCHEMA = "status_id bigint, received_at timestamp, created_at timestamp, key string, predicted_sentiment string"
TICK = "received_at timestamp"


def first_in_session(statuses: DataFrame, ticks: DataFrame, horizon_seconds: int = 3600) -> DataFrame:
    """The first delivery of each status, given out once no other one is to come.

    Spark keeps a status until ``horizon_seconds`` after its last delivery and
    then forgets it.  The watermark is on the arrival time, as senders' clocks
    can be wrong; deliveries may come out of order by as much.  ``ticks``
    (``received_at``) tells the time where no status does, such as at night or at
    the end of a table.
    """
    horizon = f"{horizon_seconds} seconds"
    posts = statuses.select("status_id", "received_at", F.struct("created_at", "text", "extended_tweet", "user").alias("rest"), F.lit(False).alias("tick"))
    rows = posts.unionByName(ticks.select("received_at", F.lit(True).alias("tick")), allowMissingColumns=True)
    first = F.min_by(F.struct("received_at", "rest", "tick"), "received_at").alias("first")
    kept = rows.withWatermark("received_at", horizon).groupBy(F.session_window("received_at", horizon), "status_id").agg(first)
    # Ticks have no id.  A filter on what is grouped would drop them before they move the watermark.
    return kept.where("not first.tick").select("status_id", "first.received_at", "first.rest.*")


def event_time_matches(firsts: DataFrame, index: DataFrame | P.TermSets, model: PipelineModel) -> DataFrame:
    """What a batch of first deliveries adds to ``event_time_counts``: narrow rows, no texts.

    One row per delivery and matching key, and one without a key per delivery.
    """
    columns = ["status_id", "received_at", "created_at"]
    matched = routed_scored(firsts, index, model).select(*columns, "key", "predicted_sentiment")
    return matched.unionByName(firsts.select(*columns), allowMissingColumns=True)


def event_time_counts(matches: DataFrame, allowed_lateness_seconds: int = 3600) -> DataFrame:
    """Hourly per-key class counts by posting time, each status once, by its first delivery.

    A status whose first delivery came more than ``allowed_lateness_seconds``
    after posting doesn't count, even if it was delivered again.
    """
    first = matches.groupBy(F.col("status_id").alias("id")).agg(F.min("received_at").alias("at"))
    once = matches.where(F.col("key").isNotNull() & (P.delay_seconds("received_at", "created_at") <= allowed_lateness_seconds))
    once = once.join(first, F.col("status_id").eqNullSafe(F.col("id")) & (F.col("received_at") == F.col("at")))
    once = once.dropDuplicates(["status_id", "key"])
    return with_window(once, "created_at", "1 hour").groupBy("key", "window", "predicted_sentiment").agg(
        F.count(F.lit(1)).alias("n")
    ).select("key", *_window_cols(), "predicted_sentiment", "n")


def start_event_time_counts(
    statuses: DataFrame,
    index: DataFrame | P.TermSets,
    model: PipelineModel,
    path: str,
    checkpoint: str,
    horizon_seconds: int = 3600,
    trigger: dict | None = None,
) -> Run:
    """Write what ``event_time_counts`` adds up to ``path``/matches; reads ticks from ``path``/ticks."""
    spark = statuses.sparkSession
    if not exists(spark, f"{path}/ticks"):
        spark.createDataFrame([], TICK).write.parquet(f"{path}/ticks")
    ticks = spark.readStream.schema(TICK).parquet(f"{path}/ticks")
    firsts = first_in_session(statuses, ticks, horizon_seconds)
    count = lambda batch: event_time_matches(batch, index, model)
    return start_batch_counts(firsts, count, f"{path}/matches", checkpoint, trigger=trigger)


def tick(spark: SparkSession, run: Run, path: str, seconds: int) -> None:
    """Tell the job of ``run`` that so many seconds have passed since the last arrival that it saw."""
    marks = [p["eventTime"]["max"] for p in run.query.recentProgress if "max" in p.get("eventTime", {})]
    if marks:
        now = F.to_timestamp(F.lit(max(marks))) + F.make_dt_interval(secs=F.lit(seconds))
        spark.range(1).select(now.alias("received_at")).coalesce(1).write.mode("append").parquet(f"{path}/ticks")


# ---------------------------------------------------------------- bounded runs


def run_bounded(run: Run, timeout_seconds: float = 300, poll_seconds: float = 1.0, stop_when_idle: bool = True) -> Run:
    """Let a processing-time query run for at most ``timeout_seconds``, then stop.

    With ``stop_when_idle`` the query also stops once a trigger finds no new
    data after some data was processed (a drained bounded source).
    """
    deadline = time.monotonic() + timeout_seconds
    query = run.query
    while time.monotonic() < deadline and query.isActive:
        query.awaitTermination(poll_seconds)
        progress = query.recentProgress
        if stop_when_idle and progress:
            processed = sum(p.get("numInputRows", 0) for p in progress)
            last = progress[-1]
            if processed > 0 and last.get("numInputRows", 0) == 0 and not query.status.get("isDataAvailable", False):
                break
    query.stop()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))
    return run
