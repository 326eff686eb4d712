SELECT tweet_id, sentiment, author, content,
       CASE WHEN sentiment IS NULL
                 OR sentiment NOT IN ('empty', 'sadness', 'enthusiam', 'worry', 'surprise', 'love', 'hate',
                                      'anger', 'neutral', 'relief', 'boredom', 'fun', 'happiness')
            THEN 'label' ELSE 'incomplete' END AS reason
FROM emotion_corpus
WHERE sentiment IS NULL
   OR sentiment NOT IN ('empty', 'sadness', 'enthusiam', 'worry', 'surprise', 'love', 'hate',
                        'anger', 'neutral', 'relief', 'boredom', 'fun', 'happiness')
   OR author IS NULL OR content IS NULL
