SELECT * FROM alerts WHERE prediction = 1 ORDER BY alert_ts DESC NULLS LAST, alert_id DESC NULLS LAST LIMIT 1
