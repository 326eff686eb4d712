WITH
-- @include posts
, author_pairs AS (
    SELECT DISTINCT p.key, s.author_id AS user_id, p.status_id
    FROM pairs p JOIN (SELECT DISTINCT status_id, author_id FROM posts) s ON s.status_id = p.status_id
),
counts AS (SELECT key, user_id, count(*) AS n_posts FROM author_pairs GROUP BY key, user_id)
SELECT key, CAST(rank AS INTEGER) AS rank, user_id, n_posts
FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY n_posts DESC, user_id) AS rank FROM counts)
WHERE rank <= 10
