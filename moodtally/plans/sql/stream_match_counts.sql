WITH
-- @include deliveries
SELECT key, count(*) AS n, count(DISTINCT status_id) AS n_distinct FROM delivery_pairs GROUP BY key
