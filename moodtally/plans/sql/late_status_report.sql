SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS post_date, count(*) AS n_rows,
       count(DISTINCT status_id) AS n_distinct,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(created_at) > 60000000) AS n_late,
       max((epoch_us(received_at) - epoch_us(created_at)) / 1e6) AS max_delay_seconds
FROM statuses GROUP BY 1
