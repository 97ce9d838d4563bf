WITH legs AS (
  SELECT chain, sender AS account, -amount AS delta FROM transfers
  UNION ALL
  SELECT chain, receiver, amount FROM transfers
)
SELECT chain, account, CAST(sum(CAST(delta AS HUGEINT)) AS DECIMAL(38,0)) AS balance
FROM legs WHERE account <> '0x0000000000000000000000000000000000000000' GROUP BY chain, account
