WITH
-- @include class_metrics
SELECT (SELECT count(*) FROM test_scored) AS n_test,
       sum(CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END * support)
         / nullif(sum(support), 0) AS weighted_f1
FROM class_f1
