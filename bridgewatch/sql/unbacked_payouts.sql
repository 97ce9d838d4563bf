SELECT chain, transaction_hash, log_index, ts, kind, account, amount
FROM legs p
WHERE kind IN ('mint', 'release') AND NOT EXISTS (
  SELECT 1 FROM legs r
  WHERE r.kind = CASE p.kind WHEN 'mint' THEN 'deposit' ELSE 'redeem' END
    AND r.account = p.account AND r.amount = p.amount AND r.place = p.place)
