WITH
-- @include deliveries
SELECT predicted_sentiment, count(*) AS n FROM scored GROUP BY 1
