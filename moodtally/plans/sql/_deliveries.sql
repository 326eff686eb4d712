-- @include clean
,
-- @include model
,
-- @include posts
,
deliveries AS MATERIALIZED (SELECT row_number() OVER () AS drid, * FROM posts),
docs AS (SELECT drid AS rid, content FROM deliveries),
-- @include score
,
delivery_pairs AS (
    SELECT DISTINCT d.drid, d.status_id, d.received_at, k.key
    FROM (SELECT drid, status_id, received_at, unnest(regexp_extract_all(lower(coalesce(content, '')), '[a-z0-9_]+')) AS term FROM deliveries) d
    JOIN key_terms k ON k.term = d.term
),
monitor AS (
    SELECT p.key, s.predicted_sentiment, count(*) AS n
    FROM delivery_pairs p JOIN scored s ON s.rid = p.drid GROUP BY 1, 2
)
