WITH parsed AS (
    SELECT key, sentiment,
           CASE WHEN regexp_full_match(regexp_replace(stored_count, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                THEN TRY_CAST(regexp_replace(stored_count, '^\s+|\s+$', '', 'g') AS BIGINT) END AS n
    FROM tally_store
)
SELECT key, count(*) AS n_classes, CAST(coalesce(sum(n), 0) AS BIGINT) AS total, count(*) FILTER (WHERE n IS NULL) AS n_bad
FROM parsed GROUP BY key
