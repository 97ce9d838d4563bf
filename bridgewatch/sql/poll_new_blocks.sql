WITH norm AS (
  SELECT chain, transaction_hash, log_index, block_number, timezone('UTC', ts) AS ts, landed_at,
         lower(return_values."from") AS sender, lower(return_values."to") AS receiver, return_values."value" AS v
  FROM polled_transfers
), valid AS (
  SELECT *, TRY_CAST(v AS DECIMAL(38,0)) AS amount,
         row_number() OVER (PARTITION BY chain, transaction_hash, log_index ORDER BY landed_at) AS rn
  FROM norm
  WHERE sender IS NOT NULL AND receiver IS NOT NULL AND regexp_full_match(v, '[0-9]+') AND length(ltrim(v, '0')) <= 38
)
SELECT v.chain, v.transaction_hash, v.log_index, v.block_number, v.ts, v.sender, v.receiver, v.amount
FROM valid v JOIN chain_cursors c USING (chain)
WHERE v.rn = 1 AND v.block_number > c.last_block
