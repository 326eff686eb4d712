WITH
-- @include posts
SELECT content FROM posts WHERE content IS NOT NULL
