-- @include scored_test_core
,
names AS (SELECT sentiment AS name FROM test_scored UNION SELECT predicted_sentiment FROM test_scored),
class_metrics AS (
    SELECT name AS sentiment,
           (SELECT count(*) FROM test_scored t WHERE t.sentiment = n.name) AS support,
           (SELECT count(*) FROM test_scored t WHERE t.predicted_sentiment = n.name) AS n_predicted,
           (SELECT count(*) FROM test_scored t WHERE t.sentiment = n.name AND t.predicted_sentiment = n.name) AS correct
    FROM names n
),
class_f1 AS (
    SELECT sentiment, support, n_predicted,
           CASE WHEN n_predicted > 0 THEN correct / n_predicted ELSE 0.0 END AS precision,
           CASE WHEN support > 0 THEN correct / support ELSE 0.0 END AS recall
    FROM class_metrics
)
