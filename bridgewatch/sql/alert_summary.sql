WITH recent AS (
  SELECT *, row_number() OVER (ORDER BY alert_ts DESC NULLS LAST, alert_id DESC NULLS LAST) AS rank
  FROM alerts QUALIFY rank <= 500
)
SELECT count(*) AS windows, count(*) FILTER (WHERE prediction = 1) AS attacks,
       arg_min(verdict, rank) AS latest_verdict, arg_min(alert_ts, rank) AS latest_ts,
       max(alert_ts) FILTER (WHERE prediction = 1) AS latest_attack_ts
FROM recent
