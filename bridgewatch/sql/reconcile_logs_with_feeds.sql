WITH logs AS (
  SELECT chain, lower(transaction_hash) AS h, log_index, topics, data
  FROM chain_logs
  WHERE lower(topics[1]) = '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef'
    AND len(topics) = 3
    AND list_bool_and(list_transform(topics, lambda t: coalesce(regexp_full_match(t, '0x[0-9a-fA-F]{64}'), false)))
    AND coalesce(regexp_full_match(data, '0x[0-9a-fA-F]{64}'), false)
), decoded AS (
  SELECT chain, h, log_index,
         '0x' || lower(substr(topics[2], 27, 40)) AS a, '0x' || lower(substr(topics[3], 27, 40)) AS b,
         CASE WHEN substr(data, 3, 32) = repeat('0', 32) THEN CAST('0x' || substr(data, 35, 32) AS UHUGEINT) END AS v
  FROM logs
), feed AS (
  SELECT chain, lower(transaction_hash) AS h, log_index, sender, receiver, amount FROM transfers
), joined AS (
  SELECT coalesce(l.chain, f.chain) AS chain, coalesce(l.h, f.h) AS transaction_hash,
         coalesce(l.log_index, f.log_index) AS log_index,
         CASE WHEN f.h IS NULL THEN 'log_only'
              WHEN l.h IS NULL THEN 'feed_only'
              WHEN l.a IS DISTINCT FROM f.sender OR l.b IS DISTINCT FROM f.receiver
                   OR l.v IS NULL OR l.v <> CAST(f.amount AS UHUGEINT) THEN 'mismatch' END AS side
  FROM decoded l FULL OUTER JOIN feed f ON l.chain = f.chain AND l.h = f.h AND l.log_index = f.log_index
)
SELECT * FROM joined WHERE side IS NOT NULL
