-- @include model
,
docs AS MATERIALIZED (
    SELECT row_number() OVER () AS rid, tweet_id, sentiment, content FROM split WHERE split = 'test'
),
-- @include score
,
test_scored AS (
    SELECT d.tweet_id, d.sentiment, d.content, s.prediction, s.predicted_sentiment, s.confidence, s.probs
    FROM docs d JOIN scored s ON s.rid = d.rid
)
