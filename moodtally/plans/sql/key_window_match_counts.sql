WITH
-- @include deliveries
, w AS (
    SELECT key, unnest([(epoch_us(received_at) // 10000000) * 10000000,
                        (epoch_us(received_at) // 10000000) * 10000000 - 10000000]) AS ws
    FROM delivery_pairs
)
SELECT key, make_timestamp(ws) AS window_start, make_timestamp(ws + 20000000) AS window_end, count(*) AS n
FROM w GROUP BY ALL
