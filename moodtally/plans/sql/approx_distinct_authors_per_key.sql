WITH
-- @include posts
SELECT p.key, CAST(count(DISTINCT f.author_id) AS DOUBLE) AS n_authors_est
FROM pairs p JOIN first_posts f ON f.status_id = p.status_id GROUP BY p.key
