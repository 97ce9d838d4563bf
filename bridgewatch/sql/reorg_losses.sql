WITH erased AS (
  SELECT t.chain, lower(t.transaction_hash) AS h, t.log_index FROM transfers t
  WHERE t.block_number <= (SELECT max(s.block_number) FROM settled_logs s WHERE s.chain = t.chain)
    AND NOT EXISTS (SELECT 1 FROM settled_logs s
                    WHERE s.chain = t.chain AND lower(s.transaction_hash) = lower(t.transaction_hash) AND s.log_index = t.log_index)
), marked AS (
  SELECT legs.*, e.h IS NOT NULL AS erased
  FROM legs LEFT JOIN erased e ON e.chain = legs.chain AND e.h = lower(legs.transaction_hash) AND e.log_index = legs.log_index
)
SELECT r.chain, lower(r.transaction_hash) AS transaction_hash, r.log_index, r.ts, r.kind, r.account, r.amount,
       lower(p.transaction_hash) AS payout_hash, p.log_index AS payout_log_index, p.ts AS payout_ts
FROM marked r LEFT JOIN marked p
  ON p.kind = CASE r.kind WHEN 'deposit' THEN 'mint' ELSE 'release' END
 AND p.account = r.account AND p.amount = r.amount AND p.place = r.place AND NOT p.erased
WHERE r.erased AND r.kind IN ('deposit', 'redeem')
