WITH routed AS (
  SELECT *, CASE
      WHEN chain = 'origin' AND sender = '0xbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbb' THEN 'bridge_back'
      WHEN chain = 'origin' AND receiver = '0xbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbb' THEN 'deposit'
      WHEN chain = 'destination' AND sender = '0x0000000000000000000000000000000000000000' THEN 'mint'
      WHEN chain = 'destination' AND receiver = '0xbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbb' AND sender <> '0xbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbb' THEN 'redeem'
      ELSE 'other' END AS route
  FROM transfers
)
SELECT chain AS source_chain, transaction_hash, log_index, ts, route, 1 AS step, 'mint' AS action,
       'destination' AS target_chain, sender AS account, amount
FROM routed WHERE route = 'deposit' AND sender <> '0x0000000000000000000000000000000000000000'
UNION ALL
SELECT chain, transaction_hash, log_index, ts, route, s.step, s.action, s.target, 
       CASE WHEN s.step = 3 THEN sender ELSE '0xbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbb' END, amount
FROM routed, (VALUES (1, 'approve', 'destination'), (2, 'burn', 'destination'), (3, 'release', 'origin')) AS s(step, action, target)
WHERE route = 'redeem'
