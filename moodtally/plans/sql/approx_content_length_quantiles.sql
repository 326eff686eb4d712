WITH
-- @include posts
, lens AS (
    SELECT CAST(created_at AS DATE) AS post_date, length(content) AS len FROM first_posts WHERE content IS NOT NULL
),
per_day AS (SELECT post_date, count(*) AS n, list_sort(list(len)) AS v FROM lens GROUP BY post_date)
SELECT post_date, n AS n_posts,
       CAST(v[greatest(CAST(ceil(0.5 * n) AS BIGINT), 1)] AS BIGINT) AS p50,
       CAST(v[greatest(CAST(ceil(0.9 * n) AS BIGINT), 1)] AS BIGINT) AS p90,
       CAST(v[greatest(CAST(ceil(0.99 * n) AS BIGINT), 1)] AS BIGINT) AS p99
FROM per_day
