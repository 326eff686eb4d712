"""Monitoring requests that arrive while the feed runs.

Statuses and requests are two streams of one job.  Their own times alone decide
which request a delivery counts for, however late either of them comes and
however they fall into batches.  So what one stream brings is kept for the
other: each batch appends its deliveries (time, tokens and class) and its requests to
tables of its own, and is matched with what earlier batches left there:

* new deliveries with all requests that are still open at their time;
* kept deliveries with new requests, from the time of the earliest one on.

Every batch writes only its own partitions, so a batch that runs again after a
stop changes nothing.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtally.functions.text import tokenize
from moodtally.operators import naive_bayes as NB
from moodtally.operators import posts as P
from moodtally.operators.joins import broadcast_if_small
from moodtally.streaming.jobs import DAY_MICROS, Run, _start, session_for
from moodtally.streaming.sinks import read_partitions, write_batch_partition

REQUEST = "key string, query string, requested_at timestamp"
DELIVERY = "received_at timestamp, tokens array<string>, predicted_sentiment string"
COUNTS = "key string, requested_at timestamp, predicted_sentiment string, n bigint"


def both_streams(statuses: DataFrame, requests: DataFrame) -> DataFrame:
    """One stream with a ``delivery`` or a ``request`` in each row."""
    posts = P.flatten_statuses(statuses).select("received_at", tokenize("content").alias("tokens"))
    deliveries = posts.select(F.struct(*posts.columns).alias("delivery"))
    asked = requests.select(F.struct("key", "query", "requested_at").alias("request"))
    return deliveries.unionByName(asked, allowMissingColumns=True)


def _period(time: str | Column, seconds: int | None) -> Column:
    """The number of the stretch of ``seconds`` that ``time`` lies in; 0 for all times without ``seconds``."""
    return F.floor(F.unix_micros(time) / F.lit(seconds * 1_000_000)) if seconds else F.lit(0).cast("bigint")


def request_index(new: DataFrame, known: DataFrame, ids: list[str], seconds: int | None = None) -> DataFrame:
    """Rows ``term, period, terms`` and ``ids`` for matching deliveries with requests.

    ``terms`` lists the terms of the same ``ids``, each with the time ``since``
    which it counts, and the same by the requests that were ``known`` already.
    Requests end after ``seconds``, if given.
    """
    rows = new.withColumn("before", F.lit(None).cast("timestamp")).unionByName(known.withColumn("before", F.col("requested_at")))
    end = F.timestamp_micros(F.unix_micros("requested_at") + F.lit((seconds or 0) * 1_000_000 - 1))
    periods = F.sequence(_period("requested_at", seconds), _period(end, seconds)) if seconds else F.array(_period("requested_at", None))
    terms = rows.select(*ids, "before", F.col("requested_at").alias("since"), periods.alias("periods"), F.explode(tokenize("query")).alias("term"))
    by_id = terms.groupBy(*ids, "term").agg(F.min("since").alias("since"), F.min("before").alias("known"), F.first("periods").alias("periods"))
    every = by_id.groupBy(*ids).agg(F.first("periods").alias("periods"), F.collect_list(F.struct("term", "since", "known")).alias("terms"))
    return every.select(*ids, "terms", "periods", F.explode("terms.term").alias("term")).select(
        *ids, "terms", "term", F.explode("periods").alias("period")
    )


def match(deliveries: DataFrame, index: DataFrame, seconds: int | None = None) -> DataFrame:
    """``deliveries`` with the ids of ``index`` that they count for, once each.

    With ``kept`` true, a delivery has met the known requests already, and only
    ids that it didn't count for then are returned.
    """
    micros = F.unix_micros("received_at")
    held = lambda t, since: (
        (F.unix_micros(since) <= micros)
        & F.array_contains(F.col("tokens"), t["term"])
        & (F.lit(True) if seconds is None else micros < F.unix_micros(since) + F.lit(seconds * 1_000_000))
    )
    # A row for each shared term; that of the smallest one stays.
    rows = deliveries.withColumn("term", F.explode(F.array_distinct("tokens"))).withColumn("period", _period("received_at", seconds))
    fitting = F.filter("terms", lambda t: held(t, t["since"]))
    again = F.col("kept") & F.exists("terms", lambda t: F.coalesce(held(t, t["known"]), F.lit(False)))
    return rows.join(index, ["term", "period"]).filter((F.col("term") == F.array_min(fitting["term"])) & ~again).drop("term", "period", "terms")


class LiveWriter:
    """The ``foreachBatch`` function of the job: keeps what came, matches it and counts classes."""

    def __init__(self, path: str, session_id: str, model: PipelineModel, ids: list[str], seconds: int | None):
        self.path, self.session_id, self.model, self.ids, self.seconds = path, session_id, model, ids, seconds

    def _kept(self, spark: SparkSession, name: str, schema: str, batch_id: int) -> DataFrame:
        rows = read_partitions(spark, f"{self.path}/{name}", schema, self.session_id)
        return rows.where(F.col("batch_id") < batch_id).drop("session_id", "batch_id")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        asked = batch.where("request is not null").select("request.*").persist()
        # Classified once each, however many requests they match, now or later.
        new = NB.score(self.model, batch.where("delivery is not null").select("delivery.*"), words_col="tokens")
        new = new.select("received_at", "tokens", "predicted_sentiment").persist()
        try:
            day = F.floor(F.unix_micros("received_at") / F.lit(DAY_MICROS)).cast("bigint")
            write_batch_partition(new.withColumn("day", day), f"{self.path}/deliveries", self.session_id, batch_id, between=("day",))
            write_batch_partition(asked, f"{self.path}/requests", self.session_id, batch_id)

            micros = lambda rows, time: rows.agg(F.min(F.unix_micros(time)).alias("first")).first()["first"]
            known = self._kept(spark, "requests", REQUEST, batch_id)
            first, since = micros(new, "received_at"), micros(asked, "requested_at")
            open_ = known
            if self.seconds and first is not None:
                open_ = known.where(F.unix_micros("requested_at") > first - self.seconds * 1_000_000)
            index = broadcast_if_small(request_index(asked, open_, self.ids, self.seconds))
            found = match(new.withColumn("kept", F.lit(False)), index, self.seconds)
            if since is not None and batch_id:
                kept = self._kept(spark, "deliveries", f"{DELIVERY}, day bigint", batch_id).where(
                    (F.col("day") >= since // DAY_MICROS) & (F.col("received_at") >= F.timestamp_micros(F.lit(since)))
                )
                same = known.join(broadcast_if_small(asked.select("key").distinct()), "key", "left_semi")
                late = broadcast_if_small(request_index(asked, same, self.ids, self.seconds))
                found = found.unionByName(match(kept.drop("day").withColumn("kept", F.lit(True)), late, self.seconds))
            counts = found.groupBy(*self.ids, "predicted_sentiment").agg(F.count("*").alias("n"))
            write_batch_partition(counts, f"{self.path}/tally", self.session_id, batch_id)
        finally:
            new.unpersist()
            asked.unpersist()


def start_live_monitor(
    statuses: DataFrame,
    requests: DataFrame,
    model: PipelineModel,
    path: str,
    checkpoint: str,
    seconds: int | None = None,
    trigger: dict | None = None,
) -> Run:
    """Start the job; its tables lie in ``path``.

    Without ``seconds``, a request lasts for ever and adds its terms to those
    of its key.  With them, every request is a session of its own that ends so
    many seconds after ``requested_at``.
    """
    session_id = session_for(checkpoint)
    writer = LiveWriter(path, session_id, model, ["key", "requested_at"] if seconds else ["key"], seconds)
    query = _start(both_streams(statuses, requests).writeStream.foreachBatch(writer), checkpoint, trigger)
    return Run(query, path, checkpoint, session_id)


def live_tally(spark: SparkSession, run: Run) -> DataFrame:
    """Per key and class: deliveries that counted so far."""
    rows = read_partitions(spark, f"{run.output}/tally", COUNTS, run.session_id)
    return rows.groupBy("key", "predicted_sentiment").agg(F.sum("n").alias("n"))


def session_tallies(spark: SparkSession, run: Run, seconds: int) -> DataFrame:
    """Per session: ``key, started_at, ended_at, n`` and ``tally``, a JSON object of class names and counts."""
    sessions = read_partitions(spark, f"{run.output}/requests", REQUEST, run.session_id).select("key", "requested_at").distinct()
    counts = read_partitions(spark, f"{run.output}/tally", COUNTS, run.session_id)
    counts = counts.groupBy("key", "requested_at", "predicted_sentiment").agg(F.sum("n").alias("n"))
    members = F.array_sort(F.collect_list(F.struct("predicted_sentiment", F.col("n").cast("string"))))
    tallies = counts.groupBy("key", "requested_at").agg(F.sum("n").alias("n"), F.to_json(F.map_from_entries(members)).alias("tally"))
    return sessions.join(tallies, ["key", "requested_at"], "left").select(
        "key",
        F.col("requested_at").alias("started_at"),
        F.timestamp_micros(F.unix_micros("requested_at") + F.lit(seconds * 1_000_000)).alias("ended_at"),
        F.coalesce("n", F.lit(0)).alias("n"),
        F.coalesce("tally", F.lit("{}")).alias("tally"),
    )
