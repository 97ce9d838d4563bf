WITH j AS (
  SELECT alert_id, source, payload,
         json_valid(payload) AND json_type(payload) = 'OBJECT' AS is_object
  FROM alert_feed
), k AS (
  SELECT *,
         is_object AND coalesce(json_type(payload, '$.prediction') IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false) AS has_prediction,
         is_object AND coalesce(json_type(payload, '$.samePairRatio') IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false) AS has_ratio
  FROM j
)
SELECT alert_id, source,
       CAST(CAST(json_extract(payload, '$.prediction') AS DOUBLE) AS INTEGER) AS prediction,
       json_extract_string(payload, '$.label') AS verdict,
       CAST(json_extract(payload, '$.confidence') AS DOUBLE) AS confidence,
       CAST(trunc(CAST(json_extract(payload, '$.txCount') AS DOUBLE)) AS BIGINT) AS tx_count,
       CAST(trunc(CAST(json_extract(payload, '$.uniqueSenders') AS DOUBLE)) AS BIGINT) AS unique_senders,
       CAST(json_extract(payload, '$.samePairRatio') AS DOUBLE) AS same_pair_ratio,
       make_timestamp(CAST(trunc(CAST(json_extract(payload, '$.timestamp') AS DOUBLE)) AS BIGINT) * 1000) AS alert_ts,
       lower(json_extract_string(payload, '$.topSender')) AS top_sender,
       lower(json_extract_string(payload, '$.topReceiver')) AS top_receiver
FROM k
WHERE has_prediction AND (CAST(json_extract(payload, '$.prediction') AS DOUBLE) <> 1 OR has_ratio)
