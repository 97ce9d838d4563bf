WITH rows AS (
  SELECT epoch_ms(ts) AS ms, epoch_ms(ts) - epoch_ms(ts) % 60000 AS ws, sender, receiver, transaction_hash, log_index
  FROM transfers WHERE chain = 'origin'
), s AS (
  SELECT ws, sender AS addr, count(*) AS c, min((ms, transaction_hash, log_index)) AS first FROM rows GROUP BY ws, sender
), r AS (
  SELECT ws, receiver AS addr, count(*) AS c, min((ms, transaction_hash, log_index)) AS first FROM rows GROUP BY ws, receiver
), sw AS (
  SELECT ws, addr, c, row_number() OVER (PARTITION BY ws ORDER BY c DESC, first DESC, addr DESC) AS k FROM s
), rw AS (
  SELECT ws, addr, c, row_number() OVER (PARTITION BY ws ORDER BY c DESC, first DESC, addr DESC) AS k FROM r
)
SELECT make_timestamp(sw.ws * 1000) AS window_start, make_timestamp((sw.ws + 60000) * 1000) AS window_end,
       sw.addr AS top_sender, sw.c AS sender_count, rw.addr AS top_receiver, rw.c AS receiver_count
FROM sw JOIN rw ON sw.ws = rw.ws AND rw.k = 1 WHERE sw.k = 1
