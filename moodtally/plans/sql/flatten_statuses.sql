WITH
-- @include posts
SELECT status_id, created_at, received_at, user_id, screen_name, content FROM posts
