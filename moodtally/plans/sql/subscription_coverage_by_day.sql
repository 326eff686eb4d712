WITH
-- @include posts
, per_day AS (SELECT CAST(created_at AS DATE) AS post_date, count(DISTINCT status_id) AS n_posts FROM posts GROUP BY 1),
day_pairs AS (
    SELECT DISTINCT p.status_id, p.key, CAST(s.created_at AS DATE) AS post_date
    FROM pairs p JOIN (SELECT DISTINCT status_id, created_at FROM posts) s ON s.status_id = p.status_id
),
matched AS (SELECT post_date, count(DISTINCT status_id) AS n_matched, count(*) AS n_matches FROM day_pairs GROUP BY 1)
SELECT d.post_date, d.n_posts, coalesce(m.n_matched, 0) AS n_matched,
       coalesce(m.n_matched, 0) / d.n_posts AS matched_share, coalesce(m.n_matches, 0) AS n_matches
FROM per_day d LEFT JOIN matched m ON m.post_date = d.post_date
