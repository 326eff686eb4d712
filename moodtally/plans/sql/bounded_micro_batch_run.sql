WITH
-- @include lines_scored
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 20000000) AS window_end, predicted_sentiment, count(*) AS n
FROM line_windows GROUP BY ALL
