SELECT s."user".id AS user_id,
       arg_max(s."user".screen_name, (s.created_at, s.status_id)) FILTER (WHERE s."user".screen_name IS NOT NULL) AS screen_name,
       min(s.created_at) AT TIME ZONE 'UTC' AS first_seen, max(s.created_at) AT TIME ZONE 'UTC' AS last_seen,
       count(DISTINCT s.status_id) AS n_posts
FROM statuses s GROUP BY 1
