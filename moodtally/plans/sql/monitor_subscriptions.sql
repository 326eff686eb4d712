WITH
-- @include deliveries
SELECT key, predicted_sentiment, n FROM monitor
