WITH
-- @include deliveries
SELECT key, predicted_sentiment, n, n / sum(n) OVER (PARTITION BY key) AS share,
       CAST(row_number() OVER (PARTITION BY key ORDER BY n DESC, predicted_sentiment) AS INTEGER) AS rank
FROM monitor
