posts AS (
    SELECT status_id, created_at AT TIME ZONE 'UTC' AS created_at, received_at AT TIME ZONE 'UTC' AS received_at,
           CAST(s."user".id AS VARCHAR) AS user_id, s."user".id AS author_id, s."user".screen_name AS screen_name,
           replace(replace(coalesce(s.extended_tweet.full_text, s.text), chr(10), ' '), chr(9), ' ') AS content
    FROM statuses s
),
first_posts AS (
    SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_at) = 1
),
sub_terms AS (
    SELECT key, list_sort(list_distinct(flatten(list(regexp_extract_all(lower(coalesce(query, '')), '[a-z0-9_]+'))))) AS terms
    FROM subscriptions GROUP BY key
),
key_terms AS (SELECT key, unnest(terms) AS term FROM sub_terms),
pairs AS (
    SELECT DISTINCT p.status_id, k.key
    FROM (SELECT status_id, unnest(regexp_extract_all(lower(coalesce(content, '')), '[a-z0-9_]+')) AS term FROM posts) p
    JOIN key_terms k ON k.term = p.term
),
first_pairs AS (
    SELECT DISTINCT p.status_id, k.key
    FROM (SELECT status_id, unnest(regexp_extract_all(lower(coalesce(content, '')), '[a-z0-9_]+')) AS term FROM first_posts) p
    JOIN key_terms k ON k.term = p.term
)
