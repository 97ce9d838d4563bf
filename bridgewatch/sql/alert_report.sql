SELECT alert_id,
       CAST(round(CAST(confidence * 100 AS DECIMAL(38,10)), 1) AS DECIMAL(38,1))::VARCHAR AS confidence_pct,
       CAST(round(CAST(same_pair_ratio AS DECIMAL(38,10)), 2) AS DECIMAL(38,2))::VARCHAR AS pair_ratio_text,
       same_pair_ratio > 0.5 AS pair_flag,
       CASE WHEN top_sender IS NOT NULL AND top_receiver IS NOT NULL THEN left(top_sender, 6) || '..' || right(top_sender, 4) END AS from_short,
       CASE WHEN top_sender IS NOT NULL AND top_receiver IS NOT NULL THEN left(top_receiver, 6) || '..' || right(top_receiver, 4) END AS to_short,
       strftime(alert_ts, '%H:%M:%S') AS time_text,
       verdict || ' ' || CAST(round(CAST(confidence * 100 AS DECIMAL(38,10)), 1) AS DECIMAL(38,1))::VARCHAR || '% tx=' || tx_count::VARCHAR
         || ' senders=' || unique_senders::VARCHAR || ' pair_ratio='
         || CAST(round(CAST(same_pair_ratio AS DECIMAL(38,10)), 2) AS DECIMAL(38,2))::VARCHAR AS line
FROM alerts
