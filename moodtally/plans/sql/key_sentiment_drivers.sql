WITH
-- @include feed_scored
,
post_words AS (
    SELECT status_id, unnest(regexp_extract_all(lower(coalesce(content, '')), '[a-z0-9_]+')) AS term FROM first_posts
),
word_counts AS (
    SELECT p.key, s.predicted_sentiment, w.term, count(*) AS n
    FROM first_pairs p JOIN scored s ON s.rid = p.status_id JOIN post_words w ON w.status_id = p.status_id
    GROUP BY ALL
),
drives AS (
    SELECT c.*, c.n * (l.log_likelihood - ln((v.total_count + 1)
               / ((SELECT sum(total_count) FROM vocab) + (SELECT count(*) FROM vocab)))) AS drive
    FROM word_counts c JOIN vocab v ON v.term = c.term
    JOIN likelihoods l ON l.term = c.term AND l.sentiment = c.predicted_sentiment
)
SELECT key, predicted_sentiment,
       CAST(row_number() OVER (PARTITION BY key, predicted_sentiment ORDER BY round(drive, 6) DESC, term) AS INTEGER) AS rank,
       term, n, drive
FROM drives WHERE round(drive, 6) > 0
QUALIFY rank <= 10
