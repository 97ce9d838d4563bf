WITH decoded AS (
  SELECT chain, transaction_hash, log_index, block_number, ts, lower(address) AS token,
         '0x' || lower(substr(topics[2], 27, 40)) AS sender,
         '0x' || lower(substr(topics[3], 27, 40)) AS receiver
  FROM chain_logs
  WHERE lower(topics[1]) = '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef'
    AND len(topics) = 3
    AND list_bool_and(list_transform(topics, lambda t: coalesce(regexp_full_match(t, '0x[0-9a-fA-F]{64}'), false)))
    AND coalesce(regexp_full_match(data, '0x[0-9a-fA-F]{64}'), false)
), events AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY chain, transaction_hash, log_index
                                 ORDER BY ts, block_number, token, sender, receiver) AS k
    FROM decoded
  ) WHERE k = 1
), rows AS (
  SELECT chain, token, epoch_ms(ts) AS ms, epoch_ms(ts) - epoch_ms(ts) % 60000 AS ws, sender, receiver
  FROM events
), gaps AS (
  SELECT chain, token, ws, (ms - lag(ms) OVER (PARTITION BY chain, token, ws ORDER BY ms)) / 1000.0 AS gap FROM rows
), gap_stats AS (
  SELECT chain, token, ws, min(gap) AS min_gap, stddev_pop(gap) AS std_gap FROM gaps GROUP BY chain, token, ws
), per_second AS (
  SELECT chain, token, ws, max(c) AS peak
  FROM (SELECT chain, token, ws, ms // 1000 AS s, count(*) AS c FROM rows GROUP BY chain, token, ws, s)
  GROUP BY chain, token, ws
), per_sender AS (
  SELECT chain, token, ws, sender, count(*) AS c FROM rows GROUP BY chain, token, ws, sender
), pair_stats AS (
  SELECT chain, token, ws, count(*) AS pairs, max(c) AS top_pair
  FROM (SELECT chain, token, ws, sender, receiver, count(*) AS c FROM rows GROUP BY chain, token, ws, sender, receiver)
  GROUP BY chain, token, ws
), receiver_stats AS (
  SELECT chain, token, ws, count(DISTINCT receiver) AS receivers FROM rows GROUP BY chain, token, ws
), entropy AS (
  SELECT chain, token, ws, -sum(p * log2(p)) AS h
  FROM (SELECT chain, token, ws, c * 1.0 / sum(c) OVER (PARTITION BY chain, token, ws) AS p FROM per_sender)
  GROUP BY chain, token, ws
)
SELECT s.chain, s.token, make_timestamp(s.ws * 1000) AS window_start,
       make_timestamp((s.ws + 60000) * 1000) AS window_end,
       s.n AS tx_count, s.senders AS unique_senders, r.receivers AS unique_receivers,
       p.pairs AS active_pairs, s.n / 60.0 AS avg_tx_per_sec, ps.peak AS max_tx_in_1sec,
       CASE WHEN s.n = 1 THEN 60.0 ELSE g.min_gap END AS min_interarrival,
       CASE WHEN s.n = 1 THEN 0.0 ELSE g.std_gap END AS std_interarrival,
       s.top_c * 1.0 / s.n AS top_sender_share, p.top_pair * 1.0 / s.n AS same_pair_ratio,
       greatest(0.0, e.h) AS sender_entropy,
       sin(2 * pi() * hour(make_timestamp((s.ws + 60000) * 1000)) / 24.0) AS sin_hour,
       cos(2 * pi() * hour(make_timestamp((s.ws + 60000) * 1000)) / 24.0) AS cos_hour,
       s.n - [4,4,5,5,4,5,8,12,18,22,28,32,35,34,30,26,22,18,15,12,10,8,6,5][hour(make_timestamp((s.ws + 60000) * 1000)) + 1] AS rate_deviation
FROM (SELECT chain, token, ws, sum(c) AS n, count(*) AS senders, max(c) AS top_c FROM per_sender GROUP BY chain, token, ws) s
JOIN receiver_stats r USING (chain, token, ws) JOIN pair_stats p USING (chain, token, ws)
JOIN per_second ps USING (chain, token, ws) JOIN gap_stats g USING (chain, token, ws) JOIN entropy e USING (chain, token, ws)
