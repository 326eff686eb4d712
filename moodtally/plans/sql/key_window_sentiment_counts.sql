WITH
-- @include deliveries
, w AS (
    SELECT p.key, s.predicted_sentiment,
           unnest([(epoch_us(p.received_at) // 10000000) * 10000000,
                   (epoch_us(p.received_at) // 10000000) * 10000000 - 10000000]) AS ws
    FROM delivery_pairs p JOIN scored s ON s.rid = p.drid
)
SELECT key, make_timestamp(ws) AS window_start, make_timestamp(ws + 20000000) AS window_end,
       predicted_sentiment, count(*) AS n
FROM w GROUP BY ALL
