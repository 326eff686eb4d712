WITH
-- @include test_scored
SELECT sentiment, predicted_sentiment, count(*) AS n FROM test_scored GROUP BY ALL
