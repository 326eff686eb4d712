WITH
-- @include posts
SELECT status_id, key FROM pairs
