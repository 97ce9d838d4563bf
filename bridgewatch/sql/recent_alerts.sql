SELECT *, CAST(row_number() OVER (ORDER BY alert_ts DESC NULLS LAST, alert_id DESC NULLS LAST) AS INTEGER) AS rank
FROM alerts QUALIFY rank <= 500
