SELECT key, arg_max(query, requested_at) AS query, max(requested_at) AT TIME ZONE 'UTC' AS requested_at, count(*) AS n_requests
FROM subscriptions GROUP BY key
