WITH windows AS (
  SELECT true AS live, tx_count, unique_senders, unique_receivers, active_pairs, avg_tx_per_sec, max_tx_in_1sec,
         min_interarrival, std_interarrival, top_sender_share, same_pair_ratio, sender_entropy, sin_hour, cos_hour, rate_deviation
  FROM features
  UNION ALL BY NAME
  SELECT false AS live, * EXCLUDE (row_id, label, attack_type) FROM labelled_windows WHERE label = 0
), named AS (
  SELECT live, unnest(['tx_count', 'unique_senders', 'unique_receivers', 'active_pairs', 'avg_tx_per_sec', 'max_tx_in_1sec',
           'min_interarrival', 'std_interarrival', 'top_sender_share', 'same_pair_ratio', 'sender_entropy', 'sin_hour',
           'cos_hour', 'rate_deviation']) AS feature,
         unnest(range(14)) AS position,
         unnest([tx_count, unique_senders, unique_receivers, active_pairs, avg_tx_per_sec, max_tx_in_1sec, min_interarrival,
           std_interarrival, top_sender_share, same_pair_ratio, sender_entropy, sin_hour, cos_hour, rate_deviation]::DOUBLE[]) AS x
  FROM windows
), rounded AS (
  SELECT feature, position, live, CASE WHEN isfinite(x) THEN round(x, 4) + 0.0 END AS v FROM named
), shares AS (
  SELECT feature, position, live, v,
         count(v) FILTER (live) OVER w / nullif(count(v) FILTER (live) OVER f, 0) AS live_share,
         count(v) FILTER (NOT live) OVER w / nullif(count(v) FILTER (NOT live) OVER f, 0) AS training_share
  FROM rounded WINDOW w AS (PARTITION BY feature ORDER BY v), f AS (PARTITION BY feature)
)
SELECT feature, CAST(position AS INT) AS position, count(v) FILTER (live) AS live_rows, count(v) FILTER (NOT live) AS training_rows,
       avg(v) FILTER (live) AS live_mean, avg(v) FILTER (NOT live) AS training_mean,
       max(abs(live_share - training_share)) FILTER (v IS NOT NULL) AS distance
FROM shares GROUP BY feature, position
