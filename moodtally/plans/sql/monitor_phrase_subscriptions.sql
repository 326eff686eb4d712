WITH
-- @include deliveries
,
phrases AS (
    SELECT DISTINCT key, regexp_extract_all(lower(part), '[a-z0-9_]+') AS words
    FROM (SELECT key, unnest(string_split(query, ',')) AS part FROM subscriptions)
),
delivery_words AS (
    SELECT drid, regexp_extract_all(lower(coalesce(content, '')), '[a-z0-9_]+') AS words FROM deliveries
),
phrase_pairs AS (
    SELECT d.drid, p.key,
           max(CASE WHEN contains(' ' || array_to_string(d.words, ' ') || ' ', ' ' || array_to_string(p.words, ' ') || ' ')
                    THEN 1 ELSE 0 END) AS is_phrase
    FROM delivery_words d JOIN phrases p ON len(p.words) > 0 AND list_has_all(d.words, p.words)
    GROUP BY d.drid, p.key
)
SELECT p.key, s.predicted_sentiment, count(*) AS n, CAST(sum(is_phrase) AS BIGINT) AS n_phrase
FROM phrase_pairs p JOIN scored s ON s.rid = p.drid
GROUP BY 1, 2
