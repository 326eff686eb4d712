WITH
-- @include merged
, requested AS (SELECT DISTINCT key FROM subscriptions),
members AS (
    SELECT key, '{' || string_agg(to_json(sentiment)::VARCHAR || ':' || to_json(CAST(n AS VARCHAR))::VARCHAR, ',' ORDER BY sentiment) || '}' AS tally
    FROM merged GROUP BY key
)
SELECT r.key, coalesce(m.tally, '{}') AS tally FROM requested r LEFT JOIN members m ON m.key = r.key
