WITH c AS (
  SELECT call_id, chain, timezone('UTC', ts) AS ts, lower(owner) AS owner,
         CASE WHEN method IN ('transferFrom', 'burnFrom') THEN lower(caller) ELSE lower(counterparty) END AS spender,
         method, succeeded, amount,
         CASE WHEN NOT succeeded THEN 0
              WHEN method IN ('approve', 'increaseAllowance') THEN amount ELSE -amount END AS delta,
         CASE WHEN succeeded AND method = 'approve' THEN 1 ELSE 0 END AS starts
  FROM token_calls
  WHERE method IN ('approve', 'increaseAllowance', 'decreaseAllowance', 'transferFrom', 'burnFrom')
), seg AS (
  SELECT *, sum(starts) OVER (PARTITION BY chain, owner, spender ORDER BY ts, call_id ROWS UNBOUNDED PRECEDING) AS segment FROM c
), val AS (
  SELECT *, sum(delta) OVER (PARTITION BY chain, owner, spender, segment ORDER BY ts, call_id ROWS UNBOUNDED PRECEDING) AS after FROM seg
)
SELECT call_id, chain, owner, spender, method, succeeded, CAST(after AS DECIMAL(38,0)) AS allowance_after,
       (method IN ('transferFrom', 'burnFrom') AND amount > after - delta) AS over_allowance
FROM val
