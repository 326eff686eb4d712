WITH
-- @include clean
,
-- @include model
SELECT sentiment, label_index, n_docs, log_prior FROM priors
