WITH
-- @include feed_scored
SELECT rid AS status_id, predicted_sentiment, confidence FROM scored
