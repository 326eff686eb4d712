-- @include clean
,
-- @include class_metrics_core
