SELECT tweet_id, count(*) AS n_rows, count(DISTINCT sentiment) AS n_labels,
       count(DISTINCT (sentiment, author, content)) = 1 AS identical
FROM emotion_corpus GROUP BY tweet_id HAVING count(*) > 1
