WITH
-- @include clean_all
,
-- @include class_metrics_core
SELECT (SELECT count(*) FROM split) AS n_clean,
       (SELECT count(*) FROM split WHERE split = 'train') AS n_train,
       (SELECT count(*) FROM split WHERE split = 'test') AS n_test,
       CAST((SELECT count(*) FROM vocab) AS INTEGER) AS vocabulary_size,
       (SELECT list(sentiment ORDER BY label_index) FROM labels) AS labels,
       (SELECT sum(CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END * support)
               / nullif(sum(support), 0) FROM class_f1) AS weighted_f1
