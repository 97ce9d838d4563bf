WITH t AS (
  SELECT chain, transaction_hash, log_index, amount, CAST(amount AS VARCHAR) AS a FROM transfers
), p AS (
  SELECT *, lpad(a, CAST(greatest(length(a), 19) AS INTEGER), '0') AS padded FROM t
)
SELECT chain, transaction_hash, log_index, amount,
       CASE WHEN amount < CAST('100000000000000000000' AS DECIMAL(38,0))
            THEN CAST(substr(padded, 1, length(padded) - 18) || '.' || right(padded, 18) AS DECIMAL(38,18)) END AS tokens,
       substr(padded, 1, length(padded) - 18) || '.' || right(padded, 18) AS tokens_text
FROM p
