WITH requests AS (
  SELECT *, CAST(ts AS DATE) AS day, min(CAST(ts AS DATE)) OVER (PARTITION BY account) AS first_day
  FROM legs WHERE kind IN ('deposit', 'redeem')
)
SELECT day, CASE kind WHEN 'deposit' THEN 'to_destination' ELSE 'to_origin' END AS direction, count(*) AS requests,
       TRY_CAST(sum(CAST(amount AS HUGEINT)) AS DECIMAL(38,0)) AS amount, count(DISTINCT account) AS users,
       count(DISTINCT account) FILTER (day = first_day) AS new_users
FROM requests GROUP BY ALL
