WITH
-- @include lines_scored
, t AS (SELECT predicted_sentiment, (epoch_us(arrived_at) // 10000000) * 10000000 AS ws FROM lines_scored)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end, predicted_sentiment, count(*) AS n
FROM t GROUP BY ALL
