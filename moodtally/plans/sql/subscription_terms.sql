WITH
-- @include posts
SELECT key, terms FROM sub_terms
