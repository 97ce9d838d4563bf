WITH copies AS (
  SELECT 0 AS feed_order, * FROM pushed_transfers
  UNION ALL
  SELECT 1 AS feed_order, * FROM polled_transfers
), norm AS (
  SELECT chain, transaction_hash, log_index, block_number, timezone('UTC', ts) AS ts,
         timezone('UTC', landed_at) AS landed_at, feed_order,
         lower(return_values."from") AS sender, lower(return_values."to") AS receiver,
         return_values."value" AS amount_text
  FROM copies
), valid AS (
  SELECT *, TRY_CAST(amount_text AS DECIMAL(38,0)) AS amount
  FROM norm
  WHERE sender IS NOT NULL AND receiver IS NOT NULL
    AND regexp_full_match(amount_text, '[0-9]+')
    AND length(ltrim(amount_text, '0')) <= 38
), firsts AS (
  SELECT chain, transaction_hash, log_index, min(landed_at) AS first_landed_at
  FROM norm GROUP BY chain, transaction_hash, log_index
), chosen AS (
  SELECT *, row_number() OVER (PARTITION BY chain, transaction_hash, log_index ORDER BY landed_at, feed_order) AS rn
  FROM valid
)
SELECT c.chain, c.transaction_hash, c.log_index, c.block_number, c.ts, f.first_landed_at,
       c.sender, c.receiver, c.amount
FROM chosen c JOIN firsts f USING (chain, transaction_hash, log_index)
WHERE c.rn = 1
