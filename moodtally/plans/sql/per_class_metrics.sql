WITH
-- @include class_metrics
SELECT sentiment, support, n_predicted, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
FROM class_f1
