WITH
-- @include posts
SELECT p.key, date_trunc('hour', f.created_at) AS hour_start, count(DISTINCT p.status_id) AS n_posts
FROM pairs p JOIN first_posts f ON f.status_id = p.status_id
GROUP BY ALL
