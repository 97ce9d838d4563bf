WITH legs AS (
  SELECT sender AS account, -CAST(amount AS HUGEINT) AS delta FROM transfers WHERE chain = 'destination'
  UNION ALL
  SELECT receiver, CAST(amount AS HUGEINT) FROM transfers WHERE chain = 'destination'
), bal AS (
  SELECT account, sum(delta) AS balance FROM legs
  WHERE account <> '0x0000000000000000000000000000000000000000' GROUP BY account
), t AS (
  SELECT request_id, chain, lower(sender) AS sender, amount_text,
         trim(amount_text, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS s
  FROM send_requests
), p AS (
  SELECT *, regexp_extract(s, '^([0-9]*)', 1) AS whole, regexp_extract(s, '\.([0-9]*)$', 1) AS frac FROM t
), a AS (
  SELECT *,
         CASE WHEN amount_text IS NULL OR length(s) = 0 THEN NULL
              WHEN NOT regexp_full_match(s, '([0-9]+(\.[0-9]+)?|\.[0-9]+)') THEN NULL
              WHEN length(frac) > 18 THEN NULL
              WHEN length(ltrim(whole || rpad(frac, 18, '0'), '0')) > 38 THEN NULL
              ELSE TRY_CAST(CASE WHEN ltrim(whole || rpad(frac, 18, '0'), '0') = '' THEN '0'
                                 ELSE ltrim(whole || rpad(frac, 18, '0'), '0') END AS DECIMAL(38,0)) END AS amount
  FROM p
)
SELECT a.request_id, a.sender, a.amount,
       CASE WHEN a.amount IS NULL OR a.amount <= 0 THEN 'bad_amount'
            WHEN a.amount > coalesce(b.balance, 0) THEN 'insufficient_balance'
            WHEN a.sender = '0xbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbb' THEN 'sender_is_bridge'
            WHEN a.chain IS NULL OR a.chain <> 'destination' THEN 'wrong_chain'
            ELSE 'ok' END AS status
FROM a LEFT JOIN bal b ON b.account = a.sender
