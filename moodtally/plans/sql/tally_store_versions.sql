WITH finished AS (
    SELECT session_id, row_number() OVER (ORDER BY ended_at, session_id) AS version FROM tally_sessions WHERE ended_at IS NOT NULL
),
once AS (SELECT session_id, batch_id, key, sentiment, max(n) AS n FROM tally_batches GROUP BY ALL),
added AS (
    SELECT f.version, f.session_id, o.key, o.sentiment, sum(o.n)::BIGINT AS n_added
    FROM once o JOIN finished f ON f.session_id = o.session_id GROUP BY ALL
),
stored AS (
    SELECT key, sentiment, sum(coalesce(TRY_CAST(trim(stored_count) AS BIGINT), 0)) AS n FROM tally_store GROUP BY ALL
)
SELECT a.version, a.session_id, a.key, a.sentiment, a.n_added,
       (coalesce((SELECT s.n FROM stored s WHERE s.key = a.key AND s.sentiment = a.sentiment), 0)
        + sum(a.n_added) OVER (PARTITION BY a.key, a.sentiment ORDER BY a.version))::BIGINT AS n
FROM added a
