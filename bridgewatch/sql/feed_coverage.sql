WITH seen AS (
  SELECT chain, lower(transaction_hash) AS h, log_index, timezone('UTC', ts) AS ts, 1 AS p, 0 AS q FROM pushed_transfers
  UNION ALL
  SELECT chain, lower(transaction_hash), log_index, timezone('UTC', ts), 0, 1 FROM polled_transfers
), events AS (
  SELECT chain, h, log_index, min(ts) AS ts, max(p) AS p, max(q) AS q FROM seen GROUP BY ALL
)
SELECT chain, date_trunc('hour', ts) AS hour, count(*) AS events, sum(p) AS pushed, sum(q) AS polled,
       count(*) FILTER (WHERE p = 1 AND q = 0) AS push_only, count(*) FILTER (WHERE q = 1 AND p = 0) AS poll_only
FROM events GROUP BY ALL
