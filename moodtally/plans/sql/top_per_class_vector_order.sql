WITH
-- @include test_scored
SELECT predicted_sentiment, CAST(rank AS INTEGER) AS rank, tweet_id, sentiment, substr(content, 1, 30) AS content,
       confidence, p0
FROM (SELECT *, probs[1] AS p0,
             row_number() OVER (PARTITION BY predicted_sentiment
                                ORDER BY list_transform(probs, lambda p: round(p, 6)) DESC, tweet_id, sentiment) AS rank
      FROM test_scored)
WHERE rank <= 10
