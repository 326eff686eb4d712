WITH
-- @include clean
SELECT tweet_id, sentiment, substr(author, 1, 30) AS author, substr(content, 1, 30) AS content
FROM clean ORDER BY tweet_id, sentiment, author, content LIMIT 5
