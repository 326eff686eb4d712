WITH dir AS (
    SELECT s."user".id AS user_id,
           arg_max(s."user".screen_name, (s.created_at, s.status_id)) FILTER (WHERE s."user".screen_name IS NOT NULL) AS screen_name,
           count(DISTINCT s.status_id) AS n_posts
    FROM statuses s GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY n_posts DESC, user_id) AS INTEGER) AS rank, user_id, screen_name, n_posts
FROM dir ORDER BY n_posts DESC, user_id LIMIT 10
