WITH
-- @include clean
,
-- @include model
, rows_ AS MATERIALIZED (
    SELECT row_number() OVER () AS rid, tweet_id, split,
           regexp_extract_all(lower(content), '[a-z0-9_]+') AS words
    FROM split
),
toks AS (SELECT rid, tweet_id, split, unnest(words) AS term FROM rows_)
SELECT t.tweet_id, t.split, v.term_index, count(*) AS n
FROM toks t JOIN vocab v ON v.term = t.term
GROUP BY t.rid, t.tweet_id, t.split, v.term_index
