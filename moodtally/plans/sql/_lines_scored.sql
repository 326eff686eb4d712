-- @include clean
,
-- @include model
,
docs AS MATERIALIZED (
    SELECT row_number() OVER () AS rid, line_seq, arrived_at, line AS content FROM relay_lines
),
-- @include score
,
lines_scored AS (
    SELECT d.line_seq, d.arrived_at, s.predicted_sentiment, s.confidence
    FROM docs d JOIN scored s ON s.rid = d.rid
),
line_windows AS (
    SELECT predicted_sentiment,
           unnest([(epoch_us(arrived_at) // 10000000) * 10000000,
                   (epoch_us(arrived_at) // 10000000) * 10000000 - 10000000]) AS ws
    FROM lines_scored
)
