-- @include clean
,
-- @include model
,
-- @include posts
,
docs AS (SELECT status_id AS rid, content FROM first_posts),
-- @include score
