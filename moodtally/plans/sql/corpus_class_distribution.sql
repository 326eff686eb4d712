WITH
-- @include clean
SELECT sentiment, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, sentiment) AS INTEGER) AS rank
FROM clean GROUP BY sentiment
