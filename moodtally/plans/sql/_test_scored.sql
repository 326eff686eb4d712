-- @include clean
,
-- @include scored_test_core
