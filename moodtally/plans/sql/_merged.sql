-- @include deliveries
,
merged AS (
    SELECT key, sentiment, CAST(sum(n) AS BIGINT) AS n FROM (
        SELECT key, sentiment, coalesce(TRY_CAST(trim(stored_count) AS BIGINT), 0) AS n FROM tally_store
        UNION ALL
        SELECT key, predicted_sentiment, n FROM monitor
    ) GROUP BY key, sentiment
)
