WITH allowed(label) AS (
    VALUES ('empty'), ('sadness'), ('enthusiam'), ('worry'), ('surprise'), ('love'), ('hate'),
           ('anger'), ('neutral'), ('relief'), ('boredom'), ('fun'), ('happiness')
),
counts AS (SELECT sentiment, count(*) AS n FROM emotion_corpus GROUP BY sentiment)
SELECT c.sentiment, c.n,
       coalesce(c.sentiment IN (SELECT label FROM allowed), false) AS allowed,
       CASE WHEN c.sentiment IS NOT NULL AND c.sentiment NOT IN (SELECT label FROM allowed)
                 AND lower(regexp_replace(c.sentiment, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) IN (SELECT label FROM allowed)
            THEN lower(regexp_replace(c.sentiment, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) END AS near_label
FROM counts c
