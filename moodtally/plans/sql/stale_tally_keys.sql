SELECT key, count(*) AS n_classes, CAST(coalesce(sum(TRY_CAST(trim(stored_count) AS BIGINT)), 0) AS BIGINT) AS total
FROM tally_store
WHERE key NOT IN (SELECT key FROM subscriptions)
GROUP BY key
