WITH
-- @include test_scored
SELECT t.tweet_id, t.content, t.sentiment, t.predicted_sentiment, t.confidence,
       l.label_index, t.prediction
FROM test_scored t LEFT JOIN labels l ON l.sentiment = t.sentiment
WHERE t.prediction = 0
