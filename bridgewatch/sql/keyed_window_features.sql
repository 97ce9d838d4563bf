WITH rows AS (
  SELECT chain, epoch_ms(ts) AS ms, epoch_ms(ts) - epoch_ms(ts) % 60000 AS ws, sender, receiver
  FROM transfers
), gaps AS (
  SELECT chain, ws, (ms - lag(ms) OVER (PARTITION BY chain, ws ORDER BY ms)) / 1000.0 AS gap FROM rows
), gap_stats AS (
  SELECT chain, ws, min(gap) AS min_gap, stddev_pop(gap) AS std_gap FROM gaps GROUP BY chain, ws
), per_second AS (
  SELECT chain, ws, max(c) AS peak FROM (SELECT chain, ws, ms // 1000 AS s, count(*) AS c FROM rows GROUP BY chain, ws, s) GROUP BY chain, ws
), per_sender AS (
  SELECT chain, ws, sender, count(*) AS c FROM rows GROUP BY chain, ws, sender
), pair_stats AS (
  SELECT chain, ws, count(*) AS pairs, max(c) AS top_pair
  FROM (SELECT chain, ws, sender, receiver, count(*) AS c FROM rows GROUP BY chain, ws, sender, receiver) GROUP BY chain, ws
), receiver_stats AS (
  SELECT chain, ws, count(DISTINCT receiver) AS receivers FROM rows GROUP BY chain, ws
), entropy AS (
  SELECT chain, ws, -sum(p * log2(p)) AS h
  FROM (SELECT chain, ws, c * 1.0 / sum(c) OVER (PARTITION BY chain, ws) AS p FROM per_sender) GROUP BY chain, ws
)
SELECT s.chain, make_timestamp(s.ws * 1000) AS window_start,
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
FROM (SELECT chain, ws, sum(c) AS n, count(*) AS senders, max(c) AS top_c FROM per_sender GROUP BY chain, ws) s
JOIN receiver_stats r USING (chain, ws) JOIN pair_stats p USING (chain, ws) JOIN per_second ps USING (chain, ws)
JOIN gap_stats g USING (chain, ws) JOIN entropy e USING (chain, ws)
