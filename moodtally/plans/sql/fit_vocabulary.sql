WITH
-- @include clean
,
-- @include model
SELECT term, term_index, total_count, doc_count FROM vocab
