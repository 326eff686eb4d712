WITH
-- @include lines_scored
SELECT predicted_sentiment, count(*) AS n FROM lines_scored GROUP BY 1
