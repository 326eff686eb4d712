WITH
-- @include posts
SELECT status_id, created_at, received_at, author_id AS user_id, content FROM first_posts
