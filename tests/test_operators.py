"""Operator tests on small hand-built rows with values checked by hand."""

import hashlib
import math

import pytest
from pyspark.ml.feature import RegexTokenizer
from pyspark.sql import functions as F

from moodtally.functions.hashing import split_bucket
from moodtally.functions.text import clean_text, tokenize
from moodtally.operators import authors as A
from moodtally.operators import corpus as C
from moodtally.operators import features as FE
from moodtally.operators import metrics as M
from moodtally.operators import naive_bayes as NB
from moodtally.operators import posts as P
from moodtally.operators import reports as R
from moodtally.operators import tally as TL
from moodtally.plans import training
from moodtally.sources.tables import CORPUS_SCHEMA, STATUS_SCHEMA, read_corpus_csv

TOKEN_CASES = [
    ("@Bob I can't wait!! #Fun_day", ["bob", "i", "can", "t", "wait", "fun_day"]),
    ("Café über niño", ["caf", "ber", "ni", "o"]),
    ("http://t.co/Ab1", ["http", "t", "co", "ab1"]),
    ("😀 !!!", []),
    ("", []),
    ("UPPER lower MiXeD", ["upper", "lower", "mixed"]),
    ("tab\there\r\nnext", ["tab", "here", "next"]),
]


def test_tokenize_examples(spark):
    df = spark.createDataFrame(TOKEN_CASES + [(None, [])], "text string, expected array<string>")
    for row in df.select(tokenize("text").alias("got"), "expected").collect():
        assert row.got == row.expected


def test_tokenize_matches_regex_tokenizer(spark):
    df = spark.createDataFrame([(t,) for t, _ in TOKEN_CASES], "text string")
    ml = RegexTokenizer(inputCol="text", outputCol="ml", pattern="\\W", toLowercase=True)
    for row in ml.transform(df).select("ml", tokenize("text").alias("ours")).collect():
        assert row.ml == row.ours


def test_clean_text_keeps_carriage_returns(spark):
    df = spark.createDataFrame([("a\n\tb",), ("a\r\nb",), ("a  b",)], "t string")
    got = [r[0] for r in df.select(clean_text("t")).collect()]
    assert got == ["a  b", "a\r b", "a  b"]


def test_vocabulary_caps_on_total_count(spark):
    docs = spark.createDataFrame(
        [(["a"] * 9 + ["b"] * 3 + ["c"],), (["b", "c"],), (["c"],)], "words array<string>"
    )
    vocab = FE.fit_vocabulary(docs, "words", size=1, min_df=2).collect()
    assert [(r.term, r.term_index, r.total_count, r.doc_count) for r in vocab] == [("b", 0, 4, 2)]


def test_vocabulary_same_for_any_partitioning(spark, sf001):
    rows = training.split_corpus(spark, sf001).where("split = 'train'").select(tokenize("content").alias("w"))
    a = [tuple(r) for r in FE.fit_vocabulary(rows.repartition(1), "w").orderBy("term_index").collect()]
    b = [tuple(r) for r in FE.fit_vocabulary(rows.repartition(7), "w").orderBy("term_index").collect()]
    assert a == b and len(a) > 0


@pytest.fixture(scope="module")
def tiny_model(spark):
    train = spark.createDataFrame(
        [("good good day", "love"), ("good fun", "love"), ("bad day", "hate")],
        "content string, sentiment string",
    )
    return NB.fit(train, min_df=1)


def test_naive_bayes_parameters(tiny_model):
    assert tiny_model.labels == ["love", "hate"]
    nb = NB.nb_stage(tiny_model.model)
    vocab = NB.model_vocabulary(tiny_model.model)
    assert [round(math.exp(p), 9) for p in nb.pi] == [round(3 / 5, 9), round(2 / 5, 9)]
    expected = {
        "love": {"good": 4 / 9, "day": 2 / 9, "fun": 2 / 9, "bad": 1 / 9},
        "hate": {"good": 1 / 6, "day": 2 / 6, "fun": 1 / 6, "bad": 2 / 6},
    }
    theta = nb.theta.toArray()
    for i, label in enumerate(tiny_model.labels):
        for j, term in enumerate(vocab):
            assert math.isclose(math.exp(theta[i][j]), expected[label][term], rel_tol=1e-9)


def test_naive_bayes_predictions(spark, tiny_model):
    texts = spark.createDataFrame(
        [(1, "good"), (2, "bad"), (3, "bad bad day"), (4, "zzz"), (5, ""), (6, None)],
        "id int, content string",
    )
    scored = NB.score(tiny_model.model, texts, keep_probabilities=True).orderBy("id").collect()
    p_love = [r.probabilities[0] for r in scored]
    for got, want in zip(p_love, [0.8, 1 / 3, 0.1, 0.6, 0.6, 0.6]):
        assert math.isclose(got, want, rel_tol=1e-9)
    assert [r.predicted_sentiment for r in scored] == ["love", "hate", "hate", "love", "love", "love"]
    assert all(math.isclose(r.confidence, max(r.probabilities)) for r in scored)


def test_priors_and_likelihood_tables_match_fitted_model(spark, sf0001):
    fitted = training.fit_model(training.split_corpus(spark, sf0001))
    nb = NB.nb_stage(fitted.model)
    priors = {r.sentiment: r.log_prior for r in training.nb_class_priors(spark, sf0001).collect()}
    for i, label in enumerate(fitted.labels):
        assert math.isclose(priors[label], nb.pi[i], rel_tol=1e-9)
    vocab = NB.model_vocabulary(fitted.model)
    theta = nb.theta.toArray()
    lik = training.nb_term_likelihoods(spark, sf0001).collect()
    assert len(lik) == len(vocab) * len(fitted.labels)
    index = {t: j for j, t in enumerate(vocab)}
    for r in lik:
        i = fitted.labels.index(r.sentiment)
        assert math.isclose(r.log_likelihood, theta[i][index[r.term]], rel_tol=1e-9)


def test_weighted_f1_is_not_accuracy(spark):
    pairs = spark.createDataFrame(
        [("0", "0"), ("0", "0"), ("0", "1"), ("1", "1"), ("2", "1")],
        "sentiment string, predicted_sentiment string",
    )
    row = M.weighted_f1(pairs).first()
    assert row.n_test == 5 and math.isclose(row.weighted_f1, 0.58)
    per = {r.sentiment: r for r in M.per_class_metrics(pairs).collect()}
    assert per["2"].f1 == 0.0 and per["2"].support == 1 and per["2"].n_predicted == 0
    empty = M.weighted_f1(pairs.where("false")).first()
    assert empty.n_test == 0 and empty.weighted_f1 is None


def test_top_per_class_orders(spark):
    rows = spark.createDataFrame(
        [
            (1, "x", "text one", 1, "b", 0.9, [0.05, 0.9, 0.05]),
            (2, "x", "text two", 1, "b", 0.5, [0.4, 0.5, 0.1]),
            (3, "x", "text three", 1, "b", 0.7, [0.2, 0.7, 0.1]),
        ],
        "tweet_id long, sentiment string, content string, prediction int, "
        "predicted_sentiment string, confidence double, probabilities array<double>",
    )
    by_conf = [r.tweet_id for r in R.top_confident_per_class(rows).orderBy("rank").collect()]
    by_vec = [r.tweet_id for r in R.top_per_class_vector_order(rows).orderBy("rank").collect()]
    assert by_conf == [1, 3, 2] and by_vec == [2, 3, 1]


def test_top_per_class_plans_a_group_limit(spark, sf0001):
    plan = training.top_confident_per_class(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_split_bucket_matches_md5(spark):
    ids = [0, 1, 7, 1700004237, 9007199254740993, -5]
    df = spark.createDataFrame([(i,) for i in ids], "tweet_id long")
    got = [r[0] for r in df.select(split_bucket("tweet_id")).collect()]
    want = [int(hashlib.md5(f"100:{i}".encode()).hexdigest()[:8], 16) % 100 for i in ids]
    assert got == want


def test_split_laws(spark, odd):
    split = training.split_corpus(spark, odd)
    clean = training.clean_corpus(spark, odd)
    assert split.count() == clean.count()
    sides = split.groupBy("tweet_id").agg(F.countDistinct("split").alias("k"))
    assert sides.where("k > 1").count() == 0


def test_clean_and_quarantine_partition_the_input(spark, odd):
    raw = training.corpus(spark, odd)
    kept = training.clean_corpus(spark, odd)
    rejected = training.corpus_quarantine(spark, odd).drop("reason")
    assert kept.unionByName(rejected).exceptAll(raw).count() == 0
    assert raw.exceptAll(kept.unionByName(rejected)).count() == 0


def test_csv_reader_handles_doubled_quotes(spark, tmp_path):
    path = tmp_path / "corpus.csv"
    # Made-up labelled rows for the reader test.
    path.write_text(
        "tweet_id,sentiment,author,content\n"
        '1,love,a,"hi, there"\n'
        "2,love,,no author\n"
        "3,hate,b,\n"
        "4,enthusiasm,c,go\n"
        "5,Love,d,case\n"
        '6,fun,e,"say ""hi"" now"\n'
    )
    clean = C.clean_corpus(read_corpus_csv(spark, str(path), CORPUS_SCHEMA))
    assert [(r.tweet_id, r.content) for r in clean.orderBy("tweet_id").collect()] == [
        (1, "hi, there"),
        (6, 'say "hi" now'),
    ]


def test_label_audit_near_labels(spark):
    df = spark.createDataFrame(
        [("Love",), (" sadness",), ("hate\r",), ("enthusiasm",), (None,), ("love",), ("love",)],
        "sentiment string",
    )
    got = {r.sentiment: (r.n, r.allowed, r.near_label) for r in C.label_audit(df).collect()}
    assert got["Love"] == (1, False, "love")
    assert got[" sadness"] == (1, False, "sadness")
    assert got["hate\r"] == (1, False, "hate")
    assert got["enthusiasm"] == (1, False, None)
    assert got[None] == (1, False, None)
    assert got["love"] == (2, True, None)


def _statuses(spark):
    import datetime as dt

    at = dt.datetime(2026, 3, 2, 12, 0, 0)
    rows = [
        (1, "short one", None, 1, "u1"),
        (2, "cut...", "cut no more", 9007199254740993, "u2"),
        (3, "a\n\tb", None, 3, "u3"),
        (4, "a\r\nb", None, 4, "u4"),
        (5, None, None, 5, None),
    ]
    data = [
        (sid, at, at, text, {"full_text": ext} if ext else None, {"id": uid, "screen_name": name})
        for sid, text, ext, uid, name in rows
    ]
    return spark.createDataFrame(data, STATUS_SCHEMA)


def test_flatten_statuses(spark):
    flat = P.flatten_statuses(_statuses(spark)).orderBy("status_id").collect()
    assert [(r.user_id, r.screen_name, r.content) for r in flat] == [
        ("1", "u1", "short one"),
        ("9007199254740993", "u2", "cut no more"),
        ("3", "u3", "a  b"),
        ("4", "u4", "a\r b"),
        ("5", None, None),
    ]


def test_subscription_terms_examples(spark):
    subs = spark.createDataFrame(
        [("k1", "#Rain"), ("k2", "der, dans"), ("k3", "café"), ("k4", "rain && sun"), ("k5", None), ("k5", "  ")],
        "key string, query string",
    )
    got = {r.key: r.terms for r in P.subscription_terms(subs).collect()}
    assert got == {"k1": ["rain"], "k2": ["dans", "der"], "k3": ["caf"], "k4": ["rain", "sun"], "k5": []}


def test_routing_counts_each_post_once_per_key(spark):
    posts = spark.createDataFrame(
        [(1, "I love Spark!"), (2, "sparkling water"), (3, "#spark and rain"), (4, "RAIN again"), (5, "nothing here"), (6, None)],
        "status_id long, content string",
    )
    subs = spark.createDataFrame(
        [("k1", "spark rain"), ("k2", "#Rain"), ("k3", "")], "key string, query string"
    )
    pairs = P.track_keywords(posts, P.subscription_terms(subs))
    got = sorted((r.key, r.status_id) for r in pairs.collect())
    assert got == [("k1", 1), ("k1", 3), ("k1", 4), ("k2", 3), ("k2", 4)]
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_parse_count(spark):
    df = spark.createDataFrame(
        [(" 12 ",), ("1.5",), ("99999999999999999999",), ("abc",), ("+7",), ("",), ("\t3\n",)], "s string"
    )
    assert [r[0] for r in df.select(TL.parse_count("s")).collect()] == [12, None, None, None, 7, None, 3]


def test_tally_merge_and_json(spark):
    stored = spark.createDataFrame(
        [("k1", "love", 3), ("k1", "hate", 1), ("k2", "fun", 7)], "key string, sentiment string, n long"
    )
    new = spark.createDataFrame([("k1", "love", 2), ("k1", "worry", 4)], "key string, sentiment string, n long")
    requested = spark.createDataFrame([("k1",), ("k2",), ("unknown",)], "key string")
    got = {r.key: r.tally for r in TL.tally_json(TL.merge_tallies(stored, new), requested).collect()}
    assert got == {"k1": '{"hate":"1","love":"5","worry":"4"}', "k2": '{"fun":"7"}', "unknown": "{}"}
    ab = TL.merge_tallies(TL.merge_tallies(stored, new), new)
    ba = TL.merge_tallies(new, TL.merge_tallies(new, stored))
    assert sorted(ab.collect()) == sorted(ba.collect())


def test_tally_json_escapes_names(spark):
    tally = spark.createDataFrame([("k", 'say "hi"', 1), ("k", "a\\b", 2)], "key string, sentiment string, n long")
    got = TL.tally_json(tally, spark.createDataFrame([("k",)], "key string")).first().tally
    assert got == '{"a\\\\b":"2","say \\"hi\\"":"1"}'


def test_latest_subscription_upserts_in_any_order(spark, odd):
    from moodtally.sources.tables import read_table

    subs = read_table(spark, odd, "subscriptions")
    early = subs.where("requested_at < timestamp'2026-03-15'")
    late = subs.where("requested_at >= timestamp'2026-03-15'")
    once = sorted(P.latest_subscriptions(subs).collect())
    a = sorted(P.latest_subscriptions(late, P.latest_subscriptions(early)).collect())
    b = sorted(P.latest_subscriptions(early, P.latest_subscriptions(late)).collect())
    assert once == a == b


def test_author_directory_merges_disjoint_batches(spark, odd):
    from moodtally.sources.tables import read_table

    firsts = P.first_deliveries(read_table(spark, odd, "statuses"))
    whole = A.directory_rows(firsts)
    part1 = A.directory_rows(firsts.where("created_at < timestamp'2026-03-15'"))
    part2 = A.directory_rows(firsts.where("created_at >= timestamp'2026-03-15'"))
    merged = A.merge_directories(part2, part1)
    cols = ["user_id", "screen_name", "first_seen", "last_seen", "n_posts"]
    assert sorted(whole.select(*cols).collect()) == sorted(merged.select(*cols).collect())


def test_model_save_refuses_overwrite(spark, tiny_model, scratch):
    NB.save(tiny_model.model, scratch)
    with pytest.raises(Exception):
        NB.save(tiny_model.model, scratch)
    NB.save(tiny_model.model, scratch, overwrite=True)
    loaded = NB.load(scratch)
    texts = spark.createDataFrame([("good day",), ("bad",)], "content string")
    assert sorted(NB.score(loaded, texts).collect()) == sorted(NB.score(tiny_model.model, texts).collect())


def test_scoring_plan_has_no_python_evaluation(spark, sf0001):
    plan = training.score_test_split(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_vectorize_counts_known_terms(spark):
    df = spark.createDataFrame([(["a", "b", "a", "zz"],), ([],)], "words array<string>")
    rows = NB.vectorize(df, ["a", "b"]).collect()
    assert rows[0].features.toArray().tolist() == [2.0, 1.0]
    assert rows[1].features.toArray().tolist() == [0.0, 0.0]


def test_count_rows_json_round_trip(spark):
    from moodtally.functions.json import counts_from_json, counts_to_json

    rows = spark.createDataFrame(
        [("k1", "love", 5), ('k"2', None, 0)], "key string, predicted_sentiment string, n long"
    )
    text = counts_to_json(rows)
    assert text.first().json == '{"key":"k1","predicted_sentiment":"love","n":5}'
    assert sorted(counts_from_json(text).collect()) == sorted(rows.collect())


def test_text_lines_split_on_line_feed_only(spark, tmp_path):
    from moodtally.sources.lines import read_lines, write_lines

    # Made-up posts; the first holds a carriage return inside the text.
    posts = spark.createDataFrame([("one\rtwo",), ("three",), ("",)], "content string")
    out = str(tmp_path / "lines")
    write_lines(posts, out)
    back = read_lines(spark, out, stream=False)
    assert sorted(r.line for r in back.collect()) == ["", "one\rtwo", "three"]


def test_statuses_from_json_records(spark):
    from moodtally.sources.lines import parse_statuses

    # A made-up status record as a message queue would carry it.
    record = (
        '{"status_id": 7, "text": "cut...", "extended_tweet": {"full_text": "cut no more"},'
        ' "user": {"id": 9007199254740993, "screen_name": "u2"}}'
    )
    parsed = parse_statuses(spark.createDataFrame([(record,)], "value string"))
    flat = P.flatten_statuses(parsed).first()
    assert (flat.status_id, flat.user_id, flat.content) == (7, "9007199254740993", "cut no more")


def test_tally_store_lookup_reads_one_bucket(spark, scratch):
    from moodtally.sources import tally_store as TS

    rows = [(f"k{i}", c, i) for i in range(200) for c in ("love", "hate")]
    table = spark.createDataFrame(rows, "key string, sentiment string, n long")
    TS.publish(spark, table, scratch, buckets=16)
    one = TS.lookup(spark, scratch, "k7")
    assert sorted((r.sentiment, r.n) for r in one.collect()) == [("hate", 7), ("love", 7)]
    scan = one._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert "PartitionFilters: [isnotnull(bucket" in scan.toString() or "bucket#" in scan.toString()
    assert scan.metrics().apply("numFiles").value() == 1
    newer = table.where("key != 'k7'")
    TS.publish(spark, newer, scratch, buckets=16)
    assert TS.lookup(spark, scratch, "k7").count() == 0
    many = TS.lookup_many(spark, scratch, spark.createDataFrame([("k1",), ("k2",), ("zz",)], "key string"))
    assert sorted(r.key for r in many.collect()) == ["k1", "k1", "k2", "k2"]
    leaves = many._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size()) if leaves.apply(i).nodeName().startswith("Scan parquet")]
    assert scans and all("bucket" in scan.partitionFilters().toString() for scan in scans)


def test_additions_kept_and_quarantined_partition_the_input(spark, odd):
    raw = training.additions(spark, odd)
    kept = training.clean_corpus_additions(spark, odd)
    rejected = training.additions_quarantine(spark, odd)
    assert set(r.reason for r in rejected.select("reason").distinct().collect()) <= {"label", "incomplete"}
    both = kept.unionByName(rejected.drop("reason"))
    assert both.exceptAll(raw).count() == 0 and raw.exceptAll(both).count() == 0


def test_scoring_with_given_tokens_equals_scoring_text(spark, tiny_model):
    texts = spark.createDataFrame([(1, "good day"), (2, "Bad, BAD day!"), (3, None)], "id int, content string")
    direct = NB.score(tiny_model.model, texts).orderBy("id").collect()
    given = NB.score(tiny_model.model, texts.withColumn("w", tokenize("content")), words_col="w")
    assert [tuple(r) for r in direct] == [tuple(r) for r in given.drop("w").orderBy("id").collect()]


def test_decode_with_explicit_names(spark, tiny_model):
    df = spark.createDataFrame([(0,), (1,), (5,)], "p int")
    got = [r[0] for r in df.select(NB.decode("p", tiny_model.model, ["LOVE", "HATE"])).collect()]
    assert got == ["LOVE", "HATE", None]
    with pytest.raises(ValueError):
        NB.decode("p", tiny_model.model, ["only one"])


def test_prediction_counts_sql_equals_dataframe(spark):
    scored = spark.createDataFrame([("a",), ("b",), ("a",), (None,)], "predicted_sentiment string")
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    by_df, by_sql = rows(R.prediction_counts(scored)), rows(R.prediction_counts(scored, via_sql=True))
    assert by_df == by_sql and dict(by_df)["a"] == 2


def test_model_with_a_unicode_token_pattern(spark):
    # Made-up labelled posts with accented words.
    train = spark.createDataFrame(
        [("café über", "love"), ("café bien", "love"), ("niño triste", "hate")], "content string, sentiment string"
    )
    pattern = r"[\p{L}\p{N}_]+"
    fitted = NB.fit(train, min_df=1, token_pattern=pattern)
    assert sorted(NB.model_vocabulary(fitted.model)) == ["bien", "café", "niño", "triste", "über"]
    got = spark.createDataFrame([("Café Über",)], "t string").select(tokenize("t", pattern)).first()[0]
    assert got == ["café", "über"]
    scored = NB.score(fitted.model, spark.createDataFrame([("CAFÉ",)], "content string")).first()
    assert scored.predicted_sentiment == "love"


def test_tally_store_merge_publishes_a_new_version(spark, scratch):
    from moodtally.sources import tally_store as TS

    schema = "key string, sentiment string, n long"
    stored = spark.createDataFrame([("k1", "love", 3), ("k1", "hate", 1), ("k2", "fun", 7)], schema)
    first = TS.publish(spark, stored, scratch, buckets=8)
    second = TS.merge_into(spark, scratch, spark.createDataFrame([("k1", "love", 2), ("k1", "worry", 4)], schema))
    assert first != second and TS.current_version(spark, scratch) == second
    got = sorted((r.key, r.sentiment, r.n) for r in TS.read_current(spark, scratch).collect())
    assert got == [("k1", "hate", 1), ("k1", "love", 5), ("k1", "worry", 4), ("k2", "fun", 7)]
    old = spark.read.option("basePath", first).parquet(first)
    assert old.count() == 3


def test_author_sketches_merge_across_batches(spark):
    from moodtally.operators import sketches as SK

    rows = [("k1", a) for a in range(5000)] + [("k2", a % 50) for a in range(400)]
    df = spark.createDataFrame(rows, "key string, author_id long")
    first, second = df.where("author_id % 2 = 0"), df.where("author_id % 2 = 1")
    merged = SK.merge_sketches(
        SK.distinct_sketch(first, ["key"], "author_id").unionByName(SK.distinct_sketch(second, ["key"], "author_id")),
        ["key"],
    )
    got = {r.key: r.n for r in SK.sketch_estimate(merged, ["key"], "n").collect()}
    assert got["k2"] == 50.0
    assert abs(got["k1"] - 5000) / 5000 < 0.05


def test_top_authors_per_key_plans_a_group_limit(spark, sf0001):
    from moodtally.plans import feed

    plan = feed.top_authors_per_key(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_model_beats_the_majority_class_on_held_out_rows(spark, sf001):
    f1 = training.weighted_f1(spark, sf001).first().weighted_f1
    test = training.split_corpus(spark, sf001).where("split = 'test'")
    majority = training.index_labels(spark, sf001).where("label_index = 0").first().sentiment
    baseline = M.weighted_f1(test.withColumn("predicted_sentiment", F.lit(majority))).first().weighted_f1
    assert f1 > baseline + 0.3


def test_feed_report_scan_reads_only_needed_columns(spark, sf0001):
    from moodtally.plans import feed

    plan = feed.late_status_report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("text" not in s and "extended_tweet" not in s and "user" not in s for s in schemas)


def test_spread_only_widens_narrow_inputs(spark):
    from moodtally.sources.tables import spread

    slots = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    wide = spark.range(100).repartition(slots * 2)
    assert spread(narrow).rdd.getNumPartitions() == slots
    assert spread(wide).rdd.getNumPartitions() == slots * 2


def test_tally_lookup_pushes_the_key_filter(spark, scratch):
    from moodtally.sources import tally_store as TS

    table = spark.createDataFrame([(f"k{i}", "love", i) for i in range(50)], "key string, sentiment string, n long")
    TS.publish(spark, table, scratch)
    plan = TS.lookup(spark, scratch, "k3")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(key,k3)" in plan


def test_a_session_folded_twice_counts_once(spark, scratch):
    from moodtally.sources import tally_store as TS

    schema = "session_id long, key string, sentiment string, n long"
    first = spark.createDataFrame([(1, "k1", "love", 2), (1, "k1", "hate", 1)], schema)
    more = spark.createDataFrame([(1, "k1", "love", 2), (2, "k1", "love", 5)], schema)
    for rows in (first, first, more, more):
        TS.merge_sessions(spark, scratch, rows)
    got = sorted((r.key, r.sentiment, r.n) for r in TS.read_current(spark, scratch).collect())
    assert got == [("k1", "hate", 1), ("k1", "love", 7)]


def test_a_merge_overtaken_by_another_starts_again(spark, scratch, monkeypatch):
    from moodtally.sources import tally_store as TS

    schema = "session_id long, key string, sentiment string, n long"
    mine, theirs = (spark.createDataFrame([(i, "k", "love", i)], schema) for i in (1, 10))
    TS.merge_sessions(spark, scratch, spark.createDataFrame([(100, "k", "love", 100)], schema))
    publish, waiting = TS.publish, [theirs]

    def publish_after_the_other(*args, **kwargs):
        if waiting:
            TS.merge_sessions(spark, scratch, waiting.pop())
        return publish(*args, **kwargs)

    monkeypatch.setattr(TS, "publish", publish_after_the_other)
    TS.merge_sessions(spark, scratch, mine)
    assert TS.read_current(spark, scratch).first().n == 111


def test_replayed_batches_count_once(spark):
    rows = [(1, 0, "k", "love", 3), (1, 0, "k", "love", 3), (1, 1, "k", "love", 3), (2, 0, "k", "love", 4)]
    batches = spark.createDataFrame(rows, "session_id long, batch_id long, key string, sentiment string, n long")
    assert sorted(r.n for r in TL.without_replays(batches).collect()) == [3, 3, 4]


def test_an_interrupted_save_is_trained_again(spark, sf0001, scratch):
    whole = training.load_or_train(spark, sf0001, scratch + "/whole")
    # What a save that ended early leaves behind.
    spark.read.text(scratch + "/whole/metadata").write.text(scratch + "/half/metadata")
    assert not NB.is_saved(spark, scratch + "/half")
    again = training.load_or_train(spark, sf0001, scratch + "/half")
    assert NB.is_saved(spark, scratch + "/half")
    assert NB.model_vocabulary(again) == NB.model_vocabulary(whole)


def test_each_status_weighs_once_by_its_first_delivery(spark):
    rows = [(1, 10, "a b"), (1, 20, "a c"), (1, 10, "a b"), (2, 5, "a a"), (3, 7, None), (3, 8, "z")]
    posts = spark.createDataFrame(rows, "status_id long, received_at long, content string")
    terms = P.once_each(posts).select(F.explode(tokenize("content")).alias("term"), "weight")
    sums = terms.groupBy("term").agg(F.sum("weight").alias("n")).where("n != 0")
    assert {r.term: r.n for r in sums.collect()} == {"a": 3, "b": 1}


def test_bag_of_words_shuffles_nothing(spark):
    rows = spark.createDataFrame([(1, ["a", "b", "a"]), (1, ["a", "b", "a"]), (2, []), (3, ["zz"])], "id long, words array<string>")
    vocabulary = spark.createDataFrame([("a", 0), ("b", 1)], "term string, term_index int")
    bags = FE.bag_of_words(rows, vocabulary, ["id"])
    assert sorted((r.id, r.term_index, r.n) for r in bags.collect()) == [(1, 0, 2), (1, 0, 2), (1, 1, 1), (1, 1, 1)]
    assert "hashpartitioning" not in bags._jdf.queryExecution().executedPlan().toString()


def test_csv_keeps_empty_texts_nulls_and_line_breaks(spark, tmp_path):
    # Made-up posts with everything that CSV has to quote.
    text = 'tweet_id,sentiment,author,content\n1,love," a ","x, ""y"" \\ \r\n z\r"\n2,,"","\\"\n3,"",b,\n'
    (tmp_path / "corpus.csv").write_bytes(text.encode())
    got = sorted(tuple(r) for r in read_corpus_csv(spark, str(tmp_path / "corpus.csv")).collect())
    assert got == [(1, "love", " a ", 'x, "y" \\ \r\n z\r'), (2, None, "", "\\"), (3, "", "b", None)]


def test_author_upserts_count_a_repeated_delivery_once(spark, odd):
    from moodtally.session import run_dir
    from moodtally.sources.kept_tables import upsert_authors
    from moodtally.sources.tables import read_table

    feed = read_table(spark, odd, "statuses")
    late = F.col("received_at") >= F.lit("2026-03-15").cast("timestamp")
    cols = ["user_id", "screen_name", "first_seen", "last_seen", "n_posts"]
    whole = sorted(upsert_authors(spark, run_dir(spark, "a"), feed).select(*cols).collect(), key=str)
    root = run_dir(spark, "b")
    for batch in (feed.where(late), feed.where(~late), feed.where("status_id % 3 = 0")):
        table = upsert_authors(spark, root, batch)
    assert sorted(table.select(*cols).collect(), key=str) == whole


def test_subscription_upserts_in_any_order(spark, scratch):
    from moodtally.sources.kept_tables import upsert_subscriptions

    rows = [("k", "rain", 3), ("k", "sun", 1), ("j", None, 2)]
    requests = spark.createDataFrame(rows, "key string, query string, at long").select(
        "key", "query", F.timestamp_seconds("at").alias("requested_at")
    )
    for query in ("query = 'rain'", "query = 'sun' or query is null"):
        table = upsert_subscriptions(spark, scratch, requests.where(query))
    assert sorted((r.key, r.query, r.n_requests) for r in table.collect()) == [("j", None, 1), ("k", "rain", 2)]
