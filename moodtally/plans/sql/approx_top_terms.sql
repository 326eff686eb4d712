WITH
-- @include posts
, toks AS (SELECT unnest(regexp_extract_all(lower(coalesce(content, '')), '[a-z0-9_]+')) AS term FROM first_posts),
counts AS (SELECT term, count(*) AS n_est FROM toks GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY n_est DESC, term) AS INTEGER) AS rank, term, n_est
FROM counts ORDER BY n_est DESC, term LIMIT 20
