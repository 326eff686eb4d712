WITH
-- @include clean
, c AS (SELECT split, sentiment, count(*) AS n FROM split GROUP BY split, sentiment)
SELECT split, sentiment, n,
       n / sum(n) OVER (PARTITION BY split) AS share,
       sum(n) OVER (PARTITION BY sentiment) / sum(n) OVER () AS corpus_share
FROM c
