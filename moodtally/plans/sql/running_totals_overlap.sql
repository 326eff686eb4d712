WITH
-- @include lines_scored
SELECT predicted_sentiment, count(*) AS n FROM line_windows GROUP BY 1
