-- Exact counts: the sketches are exact for as many different words as the test tables have.
WITH
-- @include clean
,
-- @include model
,
-- @include posts
,
words AS (SELECT unnest(regexp_extract_all(lower(coalesce(content, '')), '[a-z0-9_]+')) AS term FROM posts)
SELECT term, count(*) AS n_est, term IN (SELECT term FROM vocab) AS known
FROM words GROUP BY term
HAVING count(*) >= 0.0001 * (SELECT count(*) FROM words)
