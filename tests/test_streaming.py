"""Streaming jobs on inputs the tests write as several files (one micro-batch
each): stream equals batch, restarts, window laws, late rows, de-duplication.
All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from moodtally.operators import naive_bayes as NB
from moodtally.operators import posts as P
from moodtally.sources.tables import LINES_SCHEMA, STATUS_SCHEMA, stream_folder
from moodtally.streaming import jobs as J
from moodtally.streaming.sinks import read_partitions

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def write_batches(spark, folder, schema, batches):
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def status(sid, text, user, recv, created=None):
    return (sid, at(created if created is not None else recv), at(recv), text, None, {"id": user, "screen_name": f"u{user}"})


@pytest.fixture(scope="module")
def model(spark):
    train = spark.createDataFrame(
        [("good good day", "love"), ("good fun", "love"), ("bad day", "hate"), ("awful bad rain", "hate")],
        "content string, sentiment string",
    )
    return NB.fit(train, min_df=1).model


@pytest.fixture(scope="module")
def index(spark):
    subs = spark.createDataFrame(
        [("k1", "spark rain"), ("k2", "#Rain"), ("k3", "")], "key string, query string"
    )
    return P.term_index(P.subscription_terms(subs))


FEED = [
    [status(1, "good spark day", 10, 1), status(2, "bad rain", 11, 2), status(3, "nothing", 12, 3)],
    [status(2, "bad rain", 11, 40), status(4, "rain rain spark good", 10, 41), status(5, None, 13, 42)],
    [status(6, "#spark and #rain, bad", 14, 80), status(7, "sparkling water", 15, 81)],
]


def batch_monitor(spark, folder, index, model):
    feed = spark.read.schema(STATUS_SCHEMA).parquet(folder)
    scored = J.routed_scored(feed, index, model)
    return scored.groupBy("key", "predicted_sentiment").agg(F.count(F.lit(1)).alias("n"))


def test_monitor_stream_equals_batch(spark, scratch, index, model):
    feed = f"{scratch}/feed"
    write_batches(spark, feed, STATUS_SCHEMA, FEED)
    run = J.start_monitor(
        stream_folder(spark, feed, "statuses", max_files_per_trigger=1),
        index, model, f"{scratch}/tally", f"{scratch}/ck", "s1",
    ).wait()
    streamed = sorted(J.session_tally(spark, run.output, "s1").collect())
    assert streamed == sorted(batch_monitor(spark, feed, index, model).collect())
    batches = read_partitions(spark, run.output, J.TALLY_SCHEMA, "s1").select("batch_id").distinct().count()
    assert batches == 3
    # k1 matches deliveries of statuses 1, 2, 2 again, 4 and 6; k2 those of 2, 2 again, 4 and 6.
    assert sum(r.n for r in streamed) == 9


def test_monitor_restart_after_tally_write(spark, scratch, index, model):
    feed = f"{scratch}/feed"
    write_batches(spark, feed, STATUS_SCHEMA, FEED)
    tally, ck = f"{scratch}/tally", f"{scratch}/ck"

    def crash(batch_id):
        if batch_id == 1:
            raise RuntimeError("stop after the tally write of batch 1")

    first = J.start_monitor(
        stream_folder(spark, feed, "statuses", max_files_per_trigger=1), index, model, tally, ck, "s", after_write=crash
    )
    with pytest.raises(Exception):
        first.wait()
    J.start_monitor(
        stream_folder(spark, feed, "statuses", max_files_per_trigger=1), index, model, tally, ck, "s"
    ).wait()
    got = sorted(J.session_tally(spark, tally, "s").collect())
    assert got == sorted(batch_monitor(spark, feed, index, model).collect())


def test_empty_batch_writes_nothing(spark, scratch, index, model):
    feed = f"{scratch}/feed"
    write_batches(spark, feed, STATUS_SCHEMA, [FEED[0], [], FEED[2]])
    run = J.start_monitor(
        stream_folder(spark, feed, "statuses", max_files_per_trigger=1),
        index, model, f"{scratch}/tally", f"{scratch}/ck", "s",
    ).wait()
    written = [r.batch_id for r in read_partitions(spark, run.output, J.TALLY_SCHEMA, "s").select("batch_id").distinct().collect()]
    assert sorted(written) == [0, 2]


SCORED_SCHEMA = "arrived_at timestamp, predicted_sentiment string"
WINDOW_FILES = [
    [(at(1), "love"), (at(9), "hate")],
    [(at(10), "love")],
    [(at(25), "love")],
]


COUNT_SCHEMA = "window_start timestamp, window_end timestamp, predicted_sentiment string, n bigint"


def count_windows(batch):
    return J.window_class_counts(batch, "arrived_at", "20 seconds", "10 seconds")


def window_run(spark, scratch, files):
    folder = f"{scratch}/scored"
    write_batches(spark, folder, SCORED_SCHEMA, files)
    stream = spark.readStream.schema(SCORED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
    run = J.start_batch_counts(stream, count_windows, f"{scratch}/out", f"{scratch}/ck").wait()
    rows = J.summed_counts(spark, run, COUNT_SCHEMA, ["n"])
    return {((r.window_start - T0).total_seconds(), r.predicted_sentiment): r.n for r in rows.collect()}


EXPECTED_WINDOWS = {
    (-10.0, "love"): 1, (-10.0, "hate"): 1,
    (0.0, "love"): 2, (0.0, "hate"): 1,
    (10.0, "love"): 2,
    (20.0, "love"): 1,
}


def test_sliding_windows_include_open_windows(spark, scratch):
    got = window_run(spark, scratch, WINDOW_FILES)
    assert got == EXPECTED_WINDOWS
    totals = {}
    for (_, cls), n in got.items():
        totals[cls] = totals.get(cls, 0) + n
    assert totals == {"love": 6, "hate": 2}


def test_late_row_counts_in_its_window(spark, scratch):
    files = WINDOW_FILES + [[(at(100), "fun")], [(at(101), "fun")], [(at(2), "hate")]]
    got = window_run(spark, scratch, files)
    expected = dict(EXPECTED_WINDOWS)
    expected[(90.0, "fun")] = 2
    expected[(100.0, "fun")] = 2
    expected[(-10.0, "hate")] = 2
    expected[(0.0, "hate")] = 2
    assert got == expected
    assert window_run(spark, f"{scratch}/one", [[row for file in files for row in file]]) == expected


def test_relay_line_dedup_and_text_round_trip(spark, scratch):
    folder = f"{scratch}/lines"
    write_batches(
        spark, folder, LINES_SCHEMA,
        [
            [(0, at(0), "a\rb"), (1, at(0), ""), (1, at(0), "")],
            [(2, at(5), "   "), (2, at(5), "   "), (3, at(6), "plain")],
        ],
    )
    lines = stream_folder(spark, folder, "relay_lines", max_files_per_trigger=1)
    J.start_line_dedup(lines, f"{scratch}/dedup", f"{scratch}/ck1").wait()
    seqs = sorted(r.line_seq for r in spark.read.parquet(f"{scratch}/dedup").collect())
    assert seqs == [0, 1, 2, 3]
    texts = stream_folder(spark, folder, "relay_lines").select(F.col("line").alias("content"))
    J.start_file_sink(texts, f"{scratch}/text", f"{scratch}/ck2", fmt="text", lineSep="\n").wait()
    back = sorted(r.value for r in spark.read.option("lineSep", "\n").text(f"{scratch}/text").collect())
    assert back == sorted(["a\rb", "", "", "   ", "   ", "plain"])


def test_status_dedup_keeps_first_delivery(spark, scratch):
    folder = f"{scratch}/feed"
    write_batches(
        spark, folder, STATUS_SCHEMA,
        [
            [status(1, "x", 1, 10), status(1, "x", 1, 5), status(2, "y", 2, 11)],
            [status(1, "x", 1, 300), status(3, "z", 3, 301)],
        ],
    )
    run = J.start_status_dedup(
        stream_folder(spark, folder, "statuses", max_files_per_trigger=1),
        f"{scratch}/out", f"{scratch}/ck", "s",
    ).wait()
    rows = sorted((r.status_id, (r.received_at - T0).total_seconds()) for r in read_partitions(spark, run.output, "status_id bigint, received_at timestamp", "s").collect())
    assert rows == [(1, 5.0), (2, 11.0), (3, 301.0)]


@pytest.mark.parametrize("files_at_once", [1, 9])
def test_event_time_counts_use_the_first_delivery(spark, scratch, index, model, files_at_once):
    folder = f"{scratch}/feed"
    write_batches(
        spark, folder, STATUS_SCHEMA,
        [
            # A sender's clock a day ahead must not cost later statuses their place.
            [status(9, "nothing", 9, recv=90, created=86_400)],
            [status(1, "spark good", 1, recv=100, created=50), status(2, "spark bad", 2, recv=4000, created=200)],
            [status(1, "spark bad", 1, recv=900, created=50), status(3, "rain", 3, recv=4100, created=3700)],
            # First delivered too late, and then again as if it were new.
            [status(4, "rain", 4, recv=20_000, created=9_000), status(4, "rain", 4, recv=20_010, created=20_000)],
            [status(5, "rain good", 5, recv=50_000, created=50_000)],
        ],
    )

    def start():
        feed = stream_folder(spark, folder, "statuses", max_files_per_trigger=files_at_once)
        return J.start_event_time_counts(feed, index, model, f"{scratch}/out", f"{scratch}/ck").wait()

    J.tick(spark, start(), f"{scratch}/out", 4 * 3600)
    run = start()
    held = [p["stateOperators"][0]["numRowsTotal"] for p in run.query.recentProgress if p["stateOperators"]]
    assert held[-1] <= 2  # the others are forgotten
    rows = J.event_time_counts(read_partitions(spark, run.output, J.EVENT_SCHEMA))
    got = sorted((r.key, (r.window_start - T0).total_seconds(), r.predicted_sentiment, r.n) for r in rows.collect())
    # Status 2 arrived more than an hour after it was posted; status 1 counts once.
    assert got == [
        ("k1", 0.0, "love", 1), ("k1", 3600.0, "hate", 1), ("k1", 46_800.0, "love", 1), ("k2", 3600.0, "hate", 1), ("k2", 46_800.0, "love", 1)
    ]


def test_a_running_job_takes_up_a_new_model(spark, scratch, index, model):
    from moodtally.sources import models

    register, folder = f"{scratch}/register", f"{scratch}/feed"
    swapped = spark.createDataFrame([("good", "hate"), ("bad", "love")], "content string, sentiment string")
    swapped = NB.fit(swapped, min_df=1).model
    write_batches(spark, folder, STATUS_SCHEMA, [[status(i, "bad rain", 11, i)] for i in (1, 2)])

    def promote(batch_id):
        if batch_id == 0:
            models.publish(spark, register, swapped)

    J.start_monitor(
        stream_folder(spark, folder, "statuses", max_files_per_trigger=1),
        index, models.in_use(spark, lambda: model, register), f"{scratch}/tally", f"{scratch}/ck", "s", after_write=promote,
    ).wait()
    rows = read_partitions(spark, f"{scratch}/tally", f"{J.TALLY_SCHEMA}, model string", "s").collect()
    new = models.current(spark, register).rsplit("/", 1)[1]
    assert {(r.batch_id, r.model) for r in rows} == {(0, "first"), (1, new)}
    assert {(r.batch_id, r.predicted_sentiment) for r in rows if r.key == "k2"} == {(0, "hate"), (1, "love")}


def test_window_state_resumes_after_a_stop(spark, scratch):
    folder = f"{scratch}/scored"
    write_batches(spark, folder, SCORED_SCHEMA, WINDOW_FILES)

    def query():
        return spark.readStream.schema(SCORED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)

    def crash(batch_id):
        if batch_id == 1:
            raise RuntimeError("stop after the write of batch 1")

    out, ck = f"{scratch}/out", f"{scratch}/ck"
    with pytest.raises(Exception):
        J.start_batch_counts(query(), count_windows, out, ck, "s", after_write=crash).wait()
    run = J.start_batch_counts(query(), count_windows, out, ck, "s").wait()
    rows = J.summed_counts(spark, run, COUNT_SCHEMA, ["n"])
    got = {((r.window_start - T0).total_seconds(), r.predicted_sentiment): r.n for r in rows.collect()}
    assert got == EXPECTED_WINDOWS


def test_service_flow_start_fold_lookup(spark, sf0001, scratch):
    from moodtally.plans import streams
    from moodtally.sources import tally_store

    subs = spark.read.parquet(f"{sf0001}/subscriptions.parquet").orderBy("requested_at").first()
    run = streams.start_monitoring(
        spark, sf0001, subs.key, subs.query, f"{scratch}/tallies", f"{scratch}/ck",
        trigger={"processingTime": "1 second"},
    )
    assert run.query.isActive  # returned while the stream runs
    run.query.processAllAvailable()
    run.query.stop()
    streams.fold_session(spark, f"{scratch}/store", run.output, run.session_id)
    looked_up = {(r.sentiment, r.n) for r in tally_store.lookup(spark, f"{scratch}/store", subs.key).collect()}
    tally = {(r.predicted_sentiment, r.n) for r in J.session_tally(spark, run.output, run.session_id).collect()}
    assert looked_up == tally and len(tally) > 0


def test_line_dedup_collapses_a_hot_copy_group(spark, scratch):
    folder = f"{scratch}/lines"
    hot = [(7, at(3), "same line")] * 300
    write_batches(spark, folder, LINES_SCHEMA, [hot + [(8, at(4), "other")], hot[:50] + [(9, at(9), "")]])
    run = J.start_line_dedup(
        stream_folder(spark, folder, "relay_lines", max_files_per_trigger=1), f"{scratch}/out", f"{scratch}/ck", "s"
    ).wait()
    rows = sorted((r.line_seq, r.line) for r in read_partitions(spark, run.output, "line_seq bigint, line string", "s").collect())
    assert rows == [(7, "same line"), (8, "other"), (9, "")]


def test_monitor_on_json_status_files(spark, scratch, index, model):
    from moodtally.sources.lines import read_statuses

    folder = f"{scratch}/json"
    for rows in FEED:
        spark.createDataFrame(rows, STATUS_SCHEMA).coalesce(1).write.mode("append").json(folder)
    stream = read_statuses(spark, folder, maxFilesPerTrigger=1)
    run = J.start_monitor(stream, index, model, f"{scratch}/tally", f"{scratch}/ck").wait()
    parquet_feed = f"{scratch}/feed"
    write_batches(spark, parquet_feed, STATUS_SCHEMA, FEED)
    got = sorted(J.session_tally(spark, run.output, run.session_id).collect())
    assert got == sorted(batch_monitor(spark, parquet_feed, index, model).collect())


def test_a_subscription_without_matches_gives_empty_results(spark, sf0001):
    from moodtally.plans import streams

    rows = streams.start_monitoring_for_key(spark, sf0001, "s-none", "qqqzzzneverwritten")
    assert rows.collect() == []
    assert streams.start_monitoring_for_key(spark, sf0001, "s-empty", "").collect() == []
