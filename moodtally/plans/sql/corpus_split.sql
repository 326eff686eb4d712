WITH
-- @include clean
SELECT tweet_id, sentiment, bucket, split FROM split
