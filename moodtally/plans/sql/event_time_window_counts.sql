WITH
-- @include feed_scored
, on_time AS (
    SELECT * FROM first_posts WHERE epoch_us(received_at) - epoch_us(created_at) <= 3600000000
)
SELECT p.key, date_trunc('hour', o.created_at) AS window_start,
       date_trunc('hour', o.created_at) + INTERVAL 1 HOUR AS window_end,
       s.predicted_sentiment, count(DISTINCT p.status_id) AS n
FROM first_pairs p JOIN on_time o ON o.status_id = p.status_id JOIN scored s ON s.rid = p.status_id
GROUP BY ALL
