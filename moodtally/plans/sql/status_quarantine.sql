SELECT status_id, received_at AT TIME ZONE 'UTC' AS received_at,
       CASE WHEN text IS NULL AND extended_tweet.full_text IS NULL THEN 'no_text'
            WHEN received_at < created_at THEN 'clock'
            ELSE 'no_screen_name' END AS reason
FROM statuses
WHERE (text IS NULL AND extended_tweet.full_text IS NULL) OR received_at < created_at OR "user".screen_name IS NULL
