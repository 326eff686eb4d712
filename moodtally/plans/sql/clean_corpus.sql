WITH
-- @include clean
SELECT tweet_id, sentiment, author, content FROM clean
