WITH redeems AS (
  SELECT *, sender AS account,
         row_number() OVER (PARTITION BY sender, amount ORDER BY ts, transaction_hash, log_index) AS k
  FROM transfers
  WHERE chain = 'destination' AND receiver = '0xbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbb'
    AND sender <> '0x0000000000000000000000000000000000000000'
), releases AS (
  SELECT receiver AS account, amount, count(*) AS r FROM transfers
  WHERE chain = 'origin' AND sender = '0xbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbb'
    AND receiver <> '0xbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbb'
  GROUP BY ALL
), burns AS (
  SELECT amount, count(*) AS b FROM transfers
  WHERE chain = 'destination' AND sender = '0xbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbb'
    AND receiver = '0x0000000000000000000000000000000000000000'
  GROUP BY ALL
), judged AS (
  SELECT x.*, x.k <= coalesce(r.r, 0) AS released FROM redeems x LEFT JOIN releases r USING (account, amount)
), leftover AS (
  SELECT b.amount, b.b - coalesce((SELECT count(*) FROM judged j WHERE j.released AND j.amount = b.amount), 0) AS left_burns
  FROM burns b
), unreleased AS (
  SELECT *, row_number() OVER (PARTITION BY amount ORDER BY ts, transaction_hash, log_index) AS u
  FROM judged WHERE NOT released
)
SELECT u.chain, u.transaction_hash, u.log_index, u.ts, u.account, u.amount,
       CASE WHEN u.u <= coalesce(l.left_burns, 0) THEN 'not_released' ELSE 'not_burned' END AS status
FROM unreleased u LEFT JOIN leftover l USING (amount)
