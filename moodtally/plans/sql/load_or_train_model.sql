WITH
-- @include test_scored
SELECT tweet_id, sentiment, prediction, predicted_sentiment, confidence FROM test_scored
