WITH
-- @include deliveries
SELECT s.predicted_sentiment, count(*) AS n
FROM deliveries d JOIN scored s ON s.rid = d.drid WHERE d.content IS NOT NULL GROUP BY 1
