WITH
-- @include clean
SELECT tweet_id, split, regexp_extract_all(lower(content), '[a-z0-9_]+') AS words FROM split
