WITH w AS (
  SELECT epoch_ms(ts) - epoch_ms(ts) % 60000 AS ws, count(*) AS n FROM transfers WHERE chain = 'origin' GROUP BY 1
)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       CAST(hour(make_timestamp((ws + 60000) * 1000)) AS INTEGER) AS hour,
       sin(2 * pi() * hour(make_timestamp((ws + 60000) * 1000)) / 24.0) AS sin_hour,
       cos(2 * pi() * hour(make_timestamp((ws + 60000) * 1000)) / 24.0) AS cos_hour,
       n - [4,4,5,5,4,5,8,12,18,22,28,32,35,34,30,26,22,18,15,12,10,8,6,5][hour(make_timestamp((ws + 60000) * 1000)) + 1] AS rate_deviation
FROM w
