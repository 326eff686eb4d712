-- Scores the rows of a CTE docs(rid, content) defined before this fragment.
doc_terms AS (
    SELECT rid, term, count(*) AS x
    FROM (SELECT rid, unnest(regexp_extract_all(lower(coalesce(content, '')), '[a-z0-9_]+')) AS term FROM docs) d
    WHERE term IN (SELECT term FROM vocab)
    GROUP BY rid, term
),
doc_sums AS (
    SELECT c.rid, l.sentiment, sum(c.x * l.log_likelihood) AS total
    FROM doc_terms c JOIN likelihoods l ON l.term = c.term
    GROUP BY c.rid, l.sentiment
),
doc_raw AS (
    SELECT d.rid, p.sentiment AS cls, p.label_index, p.log_prior + coalesce(s.total, 0) AS raw
    FROM docs d CROSS JOIN priors p
    LEFT JOIN doc_sums s ON s.rid = d.rid AND s.sentiment = p.sentiment
),
doc_max AS (
    SELECT rid, cls, label_index, raw, max(raw) OVER (PARTITION BY rid) AS m FROM doc_raw
),
doc_prob AS (
    SELECT rid, cls, label_index,
           exp(raw - m) / sum(exp(raw - m)) OVER (PARTITION BY rid) AS prob,
           row_number() OVER (PARTITION BY rid ORDER BY raw DESC, label_index) AS pos
    FROM doc_max
),
scored AS MATERIALIZED (
    SELECT rid,
           max(CASE WHEN pos = 1 THEN label_index END) AS prediction,
           max(CASE WHEN pos = 1 THEN cls END) AS predicted_sentiment,
           max(CASE WHEN pos = 1 THEN prob END) AS confidence,
           list(prob ORDER BY label_index) AS probs
    FROM doc_prob GROUP BY rid
)
