SELECT tweet_id, sentiment, author, content, labelled_at AT TIME ZONE 'UTC' AS labelled_at
FROM corpus_additions
WHERE sentiment IN ('empty', 'sadness', 'enthusiam', 'worry', 'surprise', 'love', 'hate',
                    'anger', 'neutral', 'relief', 'boredom', 'fun', 'happiness')
  AND author IS NOT NULL AND content IS NOT NULL
