SELECT DISTINCT line_seq, arrived_at AT TIME ZONE 'UTC' AS arrived_at, line FROM relay_lines
