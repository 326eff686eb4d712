WITH
-- @include merged
SELECT key, sentiment, n FROM merged
