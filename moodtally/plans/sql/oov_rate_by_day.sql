WITH
-- @include clean
,
-- @include model
,
-- @include posts
,
tokens AS (
    SELECT f.status_id, CAST(f.created_at AS DATE) AS post_date,
           unnest(regexp_extract_all(lower(coalesce(f.content, '')), '[a-z0-9_]+')) AS token
    FROM first_posts f
),
per_post AS (
    SELECT f.status_id, CAST(f.created_at AS DATE) AS post_date,
           count(t.token) AS n_tokens, count(v.term) AS n_known
    FROM first_posts f
    LEFT JOIN tokens t ON t.status_id = f.status_id
    LEFT JOIN vocab v ON v.term = t.token
    GROUP BY f.status_id, CAST(f.created_at AS DATE)
)
SELECT post_date, count(*) AS n_posts, CAST(sum(n_tokens) AS BIGINT) AS n_tokens, CAST(sum(n_known) AS BIGINT) AS n_known,
       CASE WHEN sum(n_tokens) > 0 THEN sum(n_known) / sum(n_tokens) END AS known_share,
       count(*) FILTER (WHERE n_known = 0) AS n_no_known
FROM per_post GROUP BY post_date
