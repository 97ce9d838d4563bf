SELECT chain, transaction_hash, log_index,
       make_timestamp((epoch_ms(ts) - epoch_ms(ts) % 60000) * 1000) AS window_start,
       (epoch_ms(ts) - lag(epoch_ms(ts)) OVER (PARTITION BY epoch_ms(ts) - epoch_ms(ts) % 60000
                                             ORDER BY epoch_ms(ts), transaction_hash, log_index)) / 1000.0 AS gap
FROM transfers WHERE chain = 'origin'
