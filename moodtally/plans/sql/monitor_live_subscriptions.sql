WITH
-- @include deliveries
, asked AS (
    SELECT key, requested_at, unnest(regexp_extract_all(lower(coalesce(query, '')), '[a-z0-9_]+')) AS term FROM subscriptions
),
said AS (
    SELECT drid, received_at, unnest(regexp_extract_all(lower(coalesce(content, '')), '[a-z0-9_]+')) AS term FROM deliveries
),
met AS (
    SELECT DISTINCT d.drid, a.key FROM said d JOIN asked a ON a.term = d.term AND a.requested_at <= d.received_at
)
SELECT key, predicted_sentiment, count(*) AS n FROM met JOIN scored ON rid = drid GROUP BY ALL
