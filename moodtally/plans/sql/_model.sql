train AS MATERIALIZED (
    SELECT row_number() OVER () AS rid, sentiment,
           regexp_extract_all(lower(content), '[a-z0-9_]+') AS words
    FROM split WHERE split = 'train'
),
train_tokens AS (SELECT rid, sentiment, unnest(words) AS term FROM train),
term_stats AS (
    SELECT term, count(*) AS total_count, count(DISTINCT rid) AS doc_count
    FROM train_tokens GROUP BY term
),
vocab AS MATERIALIZED (
    SELECT term, total_count, doc_count,
           CAST(row_number() OVER (ORDER BY total_count DESC, term) - 1 AS INTEGER) AS term_index
    FROM term_stats WHERE doc_count >= 5
    QUALIFY row_number() OVER (ORDER BY total_count DESC, term) <= 10000
),
labels AS MATERIALIZED (
    SELECT sentiment, count(*) AS n,
           CAST(row_number() OVER (ORDER BY count(*) DESC, sentiment) - 1 AS INTEGER) AS label_index
    FROM train GROUP BY sentiment
),
priors AS (
    SELECT sentiment, label_index, n AS n_docs,
           ln((n + 1.0) / ((SELECT sum(n) FROM labels) + (SELECT count(*) FROM labels) * 1.0)) AS log_prior
    FROM labels
),
label_term_counts AS (
    SELECT t.sentiment, t.term, count(*) AS n
    FROM train_tokens t JOIN vocab v ON v.term = t.term
    GROUP BY t.sentiment, t.term
),
likelihoods AS MATERIALIZED (
    SELECT sentiment, term, n,
           ln((n + 1.0) / (sum(n) OVER (PARTITION BY sentiment) + (SELECT count(*) FROM vocab) * 1.0)) AS log_likelihood
    FROM (SELECT l.sentiment, v.term, CAST(coalesce(c.n, 0) AS BIGINT) AS n
          FROM labels l CROSS JOIN vocab v
          LEFT JOIN label_term_counts c ON c.sentiment = l.sentiment AND c.term = v.term)
)
