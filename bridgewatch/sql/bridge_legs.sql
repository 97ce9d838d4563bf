SELECT *, row_number() OVER (PARTITION BY kind, account, amount ORDER BY ts, transaction_hash, log_index) AS place
FROM (
  SELECT chain, transaction_hash, log_index, ts, amount, sender AS account,
         CASE chain WHEN 'origin' THEN 'deposit' ELSE 'redeem' END AS kind
  FROM transfers WHERE receiver = '0xbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbb' AND sender NOT IN ('0xbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbb', '0x0000000000000000000000000000000000000000')
  UNION ALL
  SELECT chain, transaction_hash, log_index, ts, amount, receiver,
         CASE chain WHEN 'origin' THEN 'release' ELSE 'mint' END
  FROM transfers WHERE receiver NOT IN ('0xbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbb', '0x0000000000000000000000000000000000000000') AND sender = CASE chain WHEN 'origin' THEN '0xbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbb' ELSE '0x0000000000000000000000000000000000000000' END
)
