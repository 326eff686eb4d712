WITH
-- @include clean
,
-- @include model
SELECT sentiment, term, n, log_likelihood FROM likelihoods
