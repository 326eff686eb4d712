SELECT key, sentiment, CAST(sum(n) AS BIGINT) AS n FROM (
    SELECT key, sentiment,
           CASE WHEN regexp_full_match(regexp_replace(stored_count, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                THEN coalesce(TRY_CAST(regexp_replace(stored_count, '^\s+|\s+$', '', 'g') AS BIGINT), 0) ELSE 0 END AS n
    FROM tally_store
    UNION ALL
    SELECT key, sentiment, n
    FROM (SELECT DISTINCT session_id, batch_id, key, sentiment, n FROM tally_batches)
    WHERE session_id IN (SELECT session_id FROM tally_sessions WHERE ended_at IS NOT NULL)
) GROUP BY key, sentiment
