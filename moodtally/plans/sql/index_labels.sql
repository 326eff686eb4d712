WITH
-- @include clean
,
-- @include model
SELECT sentiment, label_index, n FROM labels
