WITH
-- @include feed_scored
, c AS (
    SELECT f.author_id AS user_id, s.predicted_sentiment, count(*) AS n
    FROM first_posts f JOIN scored s ON s.rid = f.status_id GROUP BY 1, 2
)
SELECT user_id, predicted_sentiment, n, n / sum(n) OVER (PARTITION BY user_id) AS share FROM c
