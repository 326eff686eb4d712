WITH
-- @include deliveries
, asked AS (
    SELECT key, requested_at, unnest(regexp_extract_all(lower(coalesce(query, '')), '[a-z0-9_]+')) AS term FROM subscriptions
),
said AS (
    SELECT drid, received_at, unnest(regexp_extract_all(lower(coalesce(content, '')), '[a-z0-9_]+')) AS term FROM deliveries
),
met AS (
    SELECT DISTINCT d.drid, a.key, a.requested_at
    FROM said d
    JOIN asked a ON a.term = d.term AND a.requested_at <= d.received_at AND d.received_at < a.requested_at + INTERVAL 300 SECOND
),
counts AS (
    SELECT key, requested_at, predicted_sentiment, count(*) AS n FROM met JOIN scored ON rid = drid GROUP BY ALL
),
tallies AS (
    SELECT key, requested_at, sum(n) AS n,
           '{' || string_agg('"' || predicted_sentiment || '":"' || n || '"', ',' ORDER BY predicted_sentiment) || '}' AS tally
    FROM counts GROUP BY ALL
)
SELECT s.key, s.requested_at AS started_at, s.requested_at + INTERVAL 300 SECOND AS ended_at,
       coalesce(t.n, 0)::BIGINT AS n, coalesce(t.tally, '{}') AS tally
FROM (SELECT DISTINCT key, requested_at FROM subscriptions) s
LEFT JOIN tallies t ON t.key = s.key AND t.requested_at = s.requested_at
