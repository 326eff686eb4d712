WITH
-- @include clean
SELECT s.split, CAST(count(x.split) AS BIGINT) AS n
FROM (VALUES ('train'), ('test')) s(split) LEFT JOIN split x ON x.split = s.split
GROUP BY s.split
