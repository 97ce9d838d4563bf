WITH t AS (
  SELECT request_id, amount_text, trim(amount_text, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS s
  FROM send_requests
), p AS (
  SELECT *, regexp_extract(s, '^([0-9]*)', 1) AS whole, regexp_extract(s, '\.([0-9]*)$', 1) AS frac FROM t
), r AS (
  SELECT *, ltrim(whole || rpad(frac, 18, '0'), '0') AS digits,
         CASE WHEN amount_text IS NULL OR length(s) = 0 THEN 'null_or_empty'
              WHEN NOT regexp_full_match(s, '([0-9]+(\.[0-9]+)?|\.[0-9]+)') THEN 'malformed'
              WHEN length(frac) > 18 THEN 'too_many_decimals'
              WHEN length(ltrim(whole || rpad(frac, 18, '0'), '0')) > 38 THEN 'too_large' END AS reason
  FROM p
)
SELECT request_id, amount_text,
       CASE WHEN reason IS NULL THEN CAST(CASE WHEN digits = '' THEN '0' ELSE digits END AS DECIMAL(38,0)) END AS amount,
       reason
FROM r
