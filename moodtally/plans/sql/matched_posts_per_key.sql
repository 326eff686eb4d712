WITH
-- @include posts
SELECT k.key, count(DISTINCT p.status_id) AS n_posts, count(DISTINCT f.author_id) AS n_authors
FROM (SELECT DISTINCT key FROM subscriptions) k
LEFT JOIN pairs p ON p.key = k.key
LEFT JOIN first_posts f ON f.status_id = p.status_id
GROUP BY k.key
