"""Monitoring jobs whose requests arrive as a stream beside the feed.

Each function takes ``(spark, data_dir)``, runs its job until both streams are
drained and returns the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodtally.plans import training
from moodtally.session import run_dir
from moodtally.sources.tables import stream_table
from moodtally.streaming import live
from moodtally.streaming.jobs import Run

# How long a monitoring session runs.
SESSION_SECONDS = 300


def _run(spark: SparkSession, data_dir: str, seconds: int | None = None) -> Run:
    base = run_dir(spark, "live-monitor")
    return live.start_live_monitor(
        stream_table(spark, data_dir, "statuses", partitions=spark.sparkContext.defaultParallelism),
        stream_table(spark, data_dir, "subscriptions"),
        training.load_or_train(spark, data_dir),
        f"{base}/out",
        f"{base}/checkpoint",
        seconds,
    ).wait()


def monitor_live_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and predicted class: deliveries that match a request made by then.

    Requests are read as a stream, so that new ones count from the moment they
    are made, without restarting the job.
    """
    return live.live_tally(spark, _run(spark, data_dir))


def monitor_timed_sessions(spark: SparkSession, data_dir: str, seconds: int = SESSION_SECONDS) -> DataFrame:
    """Per request: the class tally of the deliveries that match it within ``seconds``.

    One job serves all requests, and each session ends by itself.
    """
    return live.session_tallies(spark, _run(spark, data_dir, seconds), seconds)
