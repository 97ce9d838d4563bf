SELECT window_start,
       std_interarrival < 0.05 AND tx_count >= 10 AS bot,
       same_pair_ratio >= 0.9 AND tx_count >= 10 AS looping,
       unique_receivers = 1 AND tx_count >= 20 AS targeting,
       max_tx_in_1sec >= 10 * greatest(avg_tx_per_sec, 1.0) AS burst,
       (std_interarrival < 0.05 AND tx_count >= 10) OR (same_pair_ratio >= 0.9 AND tx_count >= 10)
         OR (unique_receivers = 1 AND tx_count >= 20) OR (max_tx_in_1sec >= 10 * greatest(avg_tx_per_sec, 1.0)) AS any_flag
FROM features
