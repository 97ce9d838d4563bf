WITH daily AS (
  SELECT CAST(ts AS DATE) AS day,
         sum(CASE WHEN chain = 'origin' AND receiver = '0xbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbb' THEN amount ELSE 0 END)
       - sum(CASE WHEN chain = 'origin' AND sender = '0xbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbb' THEN amount ELSE 0 END) AS dl,
         sum(CASE WHEN chain = 'destination' AND sender = '0x0000000000000000000000000000000000000000' THEN amount ELSE 0 END)
       - sum(CASE WHEN chain = 'destination' AND receiver = '0x0000000000000000000000000000000000000000' THEN amount ELSE 0 END) AS ds
  FROM transfers GROUP BY 1
), days AS (
  SELECT CAST(d AS DATE) AS day FROM (SELECT min(day) lo, max(day) hi FROM daily), generate_series(lo, hi, INTERVAL 1 DAY) AS g(d)
), filled AS (
  SELECT days.day, coalesce(dl, 0) AS dl, coalesce(ds, 0) AS ds FROM days LEFT JOIN daily USING (day)
)
SELECT day, CAST(sum(dl) OVER w AS DECIMAL(38,0)) AS locked, CAST(sum(ds) OVER w AS DECIMAL(38,0)) AS supply,
       CAST(sum(dl) OVER w - sum(ds) OVER w AS DECIMAL(38,0)) AS gap
FROM filled WINDOW w AS (ORDER BY day ROWS UNBOUNDED PRECEDING)
