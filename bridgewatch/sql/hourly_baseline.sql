SELECT CAST(hour(window_end) AS INTEGER) AS hour, avg(tx_count) AS baseline, count(*) AS windows
FROM features GROUP BY 1
