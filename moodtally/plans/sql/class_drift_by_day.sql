WITH
-- @include feed_scored
, per_day AS (
    SELECT CAST(f.created_at AS DATE) AS post_date, s.predicted_sentiment, count(*) AS n
    FROM scored s JOIN first_posts f ON f.status_id = s.rid GROUP BY 1, 2
),
corpus_share AS (
    SELECT sentiment, count(*) / sum(count(*)) OVER () AS corpus_share FROM clean GROUP BY sentiment
)
SELECT d.post_date, d.predicted_sentiment, d.n, d.n / sum(d.n) OVER (PARTITION BY d.post_date) AS share,
       c.corpus_share
FROM per_day d LEFT JOIN corpus_share c ON c.sentiment = d.predicted_sentiment
