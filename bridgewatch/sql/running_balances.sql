WITH legs AS (
  SELECT chain, transaction_hash, log_index, ts, sender AS account, 'debit' AS leg, 0 AS leg_order, -amount AS delta FROM transfers
  UNION ALL
  SELECT chain, transaction_hash, log_index, ts, receiver, 'credit', 1, amount FROM transfers
), run AS (
  SELECT *, sum(delta) OVER (PARTITION BY chain, account ORDER BY ts, transaction_hash, log_index, leg_order
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS after
  FROM legs WHERE account <> '0x0000000000000000000000000000000000000000'
)
SELECT chain, transaction_hash, log_index, account, leg, CAST(delta AS DECIMAL(38,0)) AS delta,
       CAST(after AS DECIMAL(38,0)) AS balance_after,
       (leg = 'debit' AND -delta > after - delta) AS overdraft
FROM run
