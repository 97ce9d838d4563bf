SELECT row_id, label,
       [tx_count, unique_senders, unique_receivers, active_pairs, avg_tx_per_sec, max_tx_in_1sec,
        min_interarrival, std_interarrival, top_sender_share, same_pair_ratio, sender_entropy,
        sin_hour, cos_hour, rate_deviation]::DOUBLE[] AS features
FROM labelled_windows
