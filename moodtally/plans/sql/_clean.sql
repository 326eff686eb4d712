clean AS (
    SELECT tweet_id, sentiment, author, content
    FROM emotion_corpus
    WHERE sentiment IN ('empty', 'sadness', 'enthusiam', 'worry', 'surprise', 'love', 'hate',
                        'anger', 'neutral', 'relief', 'boredom', 'fun', 'happiness')
      AND author IS NOT NULL AND content IS NOT NULL
),
split AS (
    SELECT tweet_id, sentiment, author, content, bucket,
           CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS split
    FROM (SELECT *, CAST(CAST('0x' || substr(md5('100:' || CAST(tweet_id AS VARCHAR)), 1, 8) AS UBIGINT) % 100 AS INTEGER) AS bucket
          FROM clean)
)
