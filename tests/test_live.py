"""Requests and statuses as two streams: any split into batches gives the same result.
All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from moodtally.operators import naive_bayes as NB
from moodtally.sources.tables import STATUS_SCHEMA, SUBSCRIPTIONS_SCHEMA, stream_folder
from moodtally.streaming import live

T0 = dt.datetime(2024, 1, 1)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def status(number, text, received):
    return (number, at(received), at(received), text, None, {"id": 7, "screen_name": "u7"})


STATUSES = [
    status(1, "good rain", 10), status(2, "bad rain", 100), status(2, "bad rain", 100), status(3, "sun and rain, good", 200),
    status(4, "bad sun", 350), status(5, "good wind", 399), status(6, "good wind", 400), status(7, None, 401), status(8, "bad sun", 90_000),
]
REQUESTS = [
    ("a", "#Rain", at(100)), ("a", "sun rain", at(300)), ("b", "wind,sun", at(100)), ("c", None, at(0)), ("d", "never", at(0)), ("b", "sun", at(80_000)),
]
# By hand: key a counts rain from 100 on and sun from 300 on, key b wind and sun from 100 on.
LIVE = {("a", "hate"): 4, ("a", "love"): 1, ("b", "hate"): 2, ("b", "love"): 3}
SESSIONS = {
    ("a", 100): (3, '{"hate":"2","love":"1"}'), ("a", 300): (1, '{"hate":"1"}'), ("b", 100): (3, '{"hate":"1","love":"2"}'),
    ("c", 0): (0, "{}"), ("d", 0): (0, "{}"), ("b", 80_000): (0, "{}"),
}


@pytest.fixture(scope="module")
def model(spark):
    train = spark.createDataFrame([("good day", "love"), ("bad day", "hate")], "content string, sentiment string")
    return NB.fit(train, min_df=1).model


def run(spark, scratch, model, split, seconds=None, stops=()):
    """The job over files that hold the rows of ``split``, one file of each stream in a batch."""
    tables = {"statuses": (STATUSES, STATUS_SCHEMA), "subscriptions": (REQUESTS, SUBSCRIPTIONS_SCHEMA)}
    for name, (_, schema) in tables.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{scratch}/{name}")
    for step in [*split, None]:
        for name, rows in (step or {}).items():
            table, schema = tables[name]
            spark.createDataFrame([table[i] for i in rows], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        # Starting anew after each step is also what happens after a stop.
        done = live.start_live_monitor(
            *(stream_folder(spark, f"{scratch}/{name}", name) for name in tables), model, f"{scratch}/out", f"{scratch}/checkpoint", seconds
        ).wait()
    return done


EVERY = {"statuses": range(len(STATUSES)), "subscriptions": range(len(REQUESTS))}
SPLITS = {
    "at once": [EVERY],
    "requests first": [{"subscriptions": EVERY["subscriptions"]}, {"statuses": [0, 1, 2, 3]}, {"statuses": [4, 5, 6, 7, 8]}],
    "requests last": [{"statuses": EVERY["statuses"]}, {"subscriptions": [0, 2, 3, 4]}, {"subscriptions": [1, 5]}],
    "mixed": [{"statuses": [0, 1, 8], "subscriptions": [1, 3]}, {"statuses": [2, 3, 4], "subscriptions": [0, 5]}, {"statuses": [5, 6, 7], "subscriptions": [2, 4]}],
}


@pytest.mark.parametrize("split", SPLITS)
def test_only_times_decide(spark, scratch, model, split):
    done = run(spark, scratch, model, SPLITS[split])
    assert {(r.key, r.predicted_sentiment): r.n for r in live.live_tally(spark, done).collect()} == LIVE


@pytest.mark.parametrize("split", SPLITS)
def test_sessions_end_by_themselves(spark, scratch, model, split):
    done = run(spark, scratch, model, SPLITS[split], seconds=300)
    rows = live.session_tallies(spark, done, 300).withColumn("s", F.unix_seconds("started_at")).collect()
    start = int(T0.replace(tzinfo=dt.timezone.utc).timestamp())
    assert {(r.key, r.s - start): (r.n, r.tally) for r in rows} == SESSIONS
    assert all(r.ended_at - r.started_at == dt.timedelta(seconds=300) for r in rows)


def test_a_batch_that_runs_again_changes_nothing(spark, scratch, model):
    rows = live.both_streams(spark.createDataFrame(STATUSES, STATUS_SCHEMA), spark.createDataFrame(REQUESTS, SUBSCRIPTIONS_SCHEMA))
    writer = live.LiveWriter(scratch, "s", model, ["key"], None)
    halves = [rows.where("delivery.received_at < timestamp'2024-01-01 00:03:00' or request.key = 'b'")]
    halves.append(rows.exceptAll(halves[0]))
    for number in (0, 1, 1, 0, 1):
        writer(halves[number], number)
    tally = spark.read.parquet(f"{scratch}/tally").groupBy("key", "predicted_sentiment").agg(F.sum("n").alias("n"))
    assert {(r.key, r.predicted_sentiment): r.n for r in tally.collect()} == LIVE



def test_deliveries_are_kept_with_their_class(spark, scratch, model):
    rows = live.both_streams(spark.createDataFrame(STATUSES, STATUS_SCHEMA), spark.createDataFrame(REQUESTS, SUBSCRIPTIONS_SCHEMA))
    live.LiveWriter(scratch, "s", model, ["key"], None)(rows, 0)
    kept = spark.read.parquet(f"{scratch}/deliveries")
    assert kept.where("predicted_sentiment is not null").count() == len(STATUSES)
