WITH copies AS (
  SELECT 'pushed' AS feed, * FROM pushed_transfers
  UNION ALL
  SELECT 'polled' AS feed, * FROM polled_transfers
), judged AS (
  SELECT feed, chain, transaction_hash, log_index, CAST(timezone('UTC', ts) AS DATE) AS day,
         CASE WHEN return_values."from" IS NULL THEN 'missing_sender'
              WHEN return_values."to" IS NULL THEN 'missing_receiver'
              WHEN return_values."value" IS NULL THEN 'missing_amount'
              WHEN NOT regexp_full_match(return_values."value", '[0-9]+') THEN 'malformed_amount'
              WHEN length(ltrim(return_values."value", '0')) > 38 THEN 'amount_too_large' END AS reason
  FROM copies
)
SELECT feed, chain, day, reason, count(*) AS copies, count(DISTINCT (transaction_hash, log_index)) AS events
FROM judged WHERE reason IS NOT NULL GROUP BY feed, chain, day, reason
