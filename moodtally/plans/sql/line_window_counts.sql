WITH w AS (
    SELECT regexp_full_match(line, ' *') AS blank,
           unnest([(epoch_us(arrived_at) // 10000000) * 10000000,
                   (epoch_us(arrived_at) // 10000000) * 10000000 - 10000000]) AS ws
    FROM relay_lines
)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 20000000) AS window_end,
       count(*) AS n, count(*) FILTER (WHERE blank) AS n_blank
FROM w GROUP BY ws
