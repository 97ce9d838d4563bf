WITH rows AS (
  SELECT chain, transaction_hash, log_index, block_number, timezone('UTC', ts) AS ts, timezone('UTC', landed_at) AS landed_at
  FROM pushed_transfers
), marks AS (
  SELECT r.*, (SELECT max(e.ts) FROM rows e WHERE e.landed_at < r.landed_at) AS wm FROM rows r
), judged AS (
  SELECT *, coalesce(ts < wm - INTERVAL 120 SECOND, false) AS late,
         row_number() OVER (PARTITION BY chain, transaction_hash, log_index ORDER BY landed_at, ts) AS rn
  FROM marks
)
SELECT chain, transaction_hash, log_index,
       max(block_number) FILTER (WHERE rn = 1) AS block_number,
       max(ts) FILTER (WHERE rn = 1) AS ts, max(landed_at) FILTER (WHERE rn = 1) AS landed_at
FROM judged GROUP BY chain, transaction_hash, log_index HAVING bool_and(late)
