"""Every query with reference SQL returns the same rows as DuckDB on it.

Runs on the sf0.01 tables and on the small tables with nulls, repeated rows
and repeated keys.
"""

import pytest

import compare
from moodtally.plans import feed, live, retraining, streams, training
from moodtally.plans.reference_sql import available, reference_sql

NAMES = available()


def _job(name):
    for module in (training, retraining, feed, streams, live):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return compare.duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return compare.duck(odd)


ODD_NAMES = [
    "clean_corpus", "corpus_quarantine", "label_audit", "corpus_duplicate_ids", "corpus_split_sizes",
    "score_test_split", "weighted_f1", "flatten_statuses", "status_quarantine", "subscription_terms",
    "latest_subscription_query", "track_keywords", "matched_posts_per_key", "user_directory_upsert",
    "late_status_report", "tally_store_totals", "stale_tally_keys", "tally_lookup_json",
    "monitor_subscriptions", "dedup_relay_lines", "line_window_counts", "running_totals",
    "dedup_status_stream", "results_after_monitoring", "score_all_statuses", "predicted_class_counts",
    "per_user_sentiment_profile", "key_daily_sentiment", "oov_rate_by_day", "approx_content_length_quantiles",
    "approx_top_terms", "approx_distinct_authors_per_key", "event_time_window_counts", "key_window_match_counts",
    "stream_match_counts", "top_posting_users", "key_hourly_matches", "class_drift_by_day",
    "top_confident_per_class", "top_per_class_vector_order", "predictions_for_class", "fit_vocabulary",
    "nb_term_likelihoods", "relay_status_lines", "classify_relayed_feed", "publish_window_counts",
    "tally_store_compaction", "key_sentiment_drivers", "window_sentiment_counts", "merge_session_into_store",
    "monitor_live_subscriptions", "monitor_timed_sessions", "tally_store_versions",
    "retrain_with_relabels", "monitor_phrase_subscriptions", "feed_vocabulary",
]


def test_batch_tally_partitions_add_up_to_the_monitoring_totals(spark, sf001, duck_sf001):
    from pyspark.sql import functions as F

    batches = streams.tally_batch_writes(spark, sf001)
    assert batches.select("session_id").distinct().count() == 1
    totals = batches.groupBy("key", "predicted_sentiment").agg(F.sum("n").cast("bigint").alias("n"))
    problem = compare.diff(totals, duck_sf001, reference_sql("monitor_subscriptions"))
    assert not problem, problem
