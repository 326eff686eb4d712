WITH
-- @include deliveries
, request AS (
    SELECT key, query FROM subscriptions ORDER BY requested_at DESC, key LIMIT 1
),
request_terms AS (
    SELECT DISTINCT key, unnest(regexp_extract_all(lower(coalesce(query, '')), '[a-z0-9_]+')) AS term FROM request
),
hits AS (
    SELECT DISTINCT d.drid, r.key
    FROM (SELECT drid, unnest(regexp_extract_all(lower(coalesce(content, '')), '[a-z0-9_]+')) AS term FROM deliveries) d
    JOIN request_terms r ON r.term = d.term
)
SELECT h.key, s.predicted_sentiment, count(*) AS n
FROM hits h JOIN scored s ON s.rid = h.drid GROUP BY 1, 2
