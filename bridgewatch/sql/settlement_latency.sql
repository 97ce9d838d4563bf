WITH waits AS (
  SELECT CAST(r.ts AS DATE) AS day, CASE r.kind WHEN 'deposit' THEN 'to_destination' ELSE 'to_origin' END AS direction,
         epoch_us(p.ts) // 1000 - epoch_us(r.ts) // 1000 AS wait
  FROM legs r LEFT JOIN legs p
    ON p.kind = CASE r.kind WHEN 'deposit' THEN 'mint' ELSE 'release' END
   AND p.account = r.account AND p.amount = r.amount AND p.place = r.place
  WHERE r.kind IN ('deposit', 'redeem')
), counted AS (
  SELECT *, count(wait) OVER (PARTITION BY day, direction ORDER BY wait NULLS LAST) AS upto,
         count(wait) OVER (PARTITION BY day, direction) AS settled
  FROM waits
)
SELECT day, direction, count(*) AS requests, count(wait) AS settled, count(*) FILTER (wait <= 60000) AS within_60s,
       min(wait) FILTER (100 * upto >= 50 * settled) / 1000.0 AS median_wait,
       min(wait) FILTER (100 * upto >= 95 * settled) / 1000.0 AS p95_wait,
       max(wait) / 1000.0 AS max_wait
FROM counted GROUP BY day, direction
