WITH norm AS (
  SELECT chain, transaction_hash, log_index, block_number, landed_at,
         lower(return_values."from") AS sender, lower(return_values."to") AS receiver, return_values."value" AS v
  FROM polled_transfers
), valid AS (
  SELECT * FROM norm
  WHERE sender IS NOT NULL AND receiver IS NOT NULL AND regexp_full_match(v, '[0-9]+') AND length(ltrim(v, '0')) <= 38
), heads AS (
  SELECT v.chain, max(v.block_number) AS head FROM valid v JOIN chain_cursors c USING (chain)
  WHERE v.block_number > c.last_block GROUP BY v.chain
)
SELECT c.chain, greatest(c.last_block, coalesce(h.head, c.last_block)) AS last_block,
       greatest(c.last_block, coalesce(h.head, c.last_block)) > c.last_block AS advanced
FROM chain_cursors c LEFT JOIN heads h USING (chain)
