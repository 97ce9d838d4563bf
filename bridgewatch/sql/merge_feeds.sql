WITH copies AS (
  SELECT 'pushed' AS feed, 0 AS feed_order, * FROM pushed_transfers
  UNION ALL
  SELECT 'polled' AS feed, 1 AS feed_order, * FROM polled_transfers
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY chain, transaction_hash, log_index ORDER BY landed_at, feed_order) AS rn,
         count(*) OVER (PARTITION BY chain, transaction_hash, log_index) AS copies
  FROM copies
)
SELECT chain, transaction_hash, log_index, block_number, timezone('UTC', ts) AS ts,
       timezone('UTC', landed_at) AS landed_at, feed,
       lower(return_values."from") AS sender, lower(return_values."to") AS receiver,
       CASE WHEN regexp_full_match(return_values."value", '[0-9]+') AND length(ltrim(return_values."value", '0')) <= 38
            THEN TRY_CAST(return_values."value" AS DECIMAL(38,0)) END AS amount,
       copies
FROM ranked WHERE rn = 1
