WITH
-- @include lines_scored
SELECT make_timestamp(ws) AS window_start,
       '{"predictedSentiment":"' || predicted_sentiment || '","count(predictedSentiment)":' || count(*) || '}' AS record,
       predicted_sentiment, count(*) AS n
FROM line_windows GROUP BY ws, predicted_sentiment
