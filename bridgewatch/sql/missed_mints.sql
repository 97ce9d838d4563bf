WITH deposits AS (
  SELECT *, sender AS account,
         row_number() OVER (PARTITION BY sender, amount ORDER BY ts, transaction_hash, log_index) AS k
  FROM transfers
  WHERE chain = 'origin' AND receiver = '0xbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbb'
    AND sender NOT IN ('0xbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbb', '0x0000000000000000000000000000000000000000')
), mints AS (
  SELECT receiver AS account, amount, count(*) AS m FROM transfers
  WHERE chain = 'destination' AND sender = '0x0000000000000000000000000000000000000000'
    AND receiver NOT IN ('0xbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbb', '0x0000000000000000000000000000000000000000')
  GROUP BY ALL
)
SELECT d.chain, d.transaction_hash, d.log_index, d.block_number, d.ts, d.account, d.amount
FROM deposits d LEFT JOIN mints m USING (account, amount)
WHERE d.k > coalesce(m.m, 0)
