WITH x AS (
  SELECT label,
         unnest(['tx_count', 'unique_senders', 'unique_receivers', 'active_pairs', 'avg_tx_per_sec', 'max_tx_in_1sec',
                 'min_interarrival', 'std_interarrival', 'top_sender_share', 'same_pair_ratio', 'sender_entropy',
                 'sin_hour', 'cos_hour', 'rate_deviation']) AS feature,
         unnest(range(14)) AS position,
         unnest([tx_count, unique_senders, unique_receivers, active_pairs, avg_tx_per_sec, max_tx_in_1sec,
                 min_interarrival, std_interarrival, top_sender_share, same_pair_ratio, sender_entropy,
                 sin_hour, cos_hour, rate_deviation]::DOUBLE[]) AS v
  FROM labelled_windows
)
SELECT feature, CAST(position AS INTEGER) AS position,
       CAST(round(CAST(avg(v) FILTER (WHERE label = 0) AS DECIMAL(38,18)), 3) AS DOUBLE) AS mean_normal,
       CAST(round(CAST(avg(v) FILTER (WHERE label = 1) AS DECIMAL(38,18)), 3) AS DOUBLE) AS mean_attack
FROM x GROUP BY feature, position
