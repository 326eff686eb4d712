WITH
-- @include feed_scored
SELECT p.key, CAST(f.created_at AS DATE) AS post_date, s.predicted_sentiment, count(DISTINCT p.status_id) AS n
FROM pairs p JOIN first_posts f ON f.status_id = p.status_id JOIN scored s ON s.rid = p.status_id
GROUP BY ALL
