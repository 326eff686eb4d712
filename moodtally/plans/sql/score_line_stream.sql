WITH
-- @include lines_scored
SELECT line_seq, arrived_at AT TIME ZONE 'UTC' AS arrived_at, predicted_sentiment, confidence FROM lines_scored
