WITH terms AS (
  SELECT kind, position, any_value(value) AS value, any_value(vector) AS vector FROM model_terms GROUP BY kind, position
), consts AS (
  SELECT max(value) FILTER (WHERE kind = 'intercept') AS b0, max(value) FILTER (WHERE kind = 'gamma') AS g,
         max(value) FILTER (WHERE kind = 'sigmoid_a') AS sa, max(value) FILTER (WHERE kind = 'sigmoid_b') AS sb
  FROM terms
), x AS (
  SELECT row_id,
         unnest([tx_count, unique_senders, unique_receivers, active_pairs, avg_tx_per_sec, max_tx_in_1sec,
                 min_interarrival, std_interarrival, top_sender_share, same_pair_ratio, sender_entropy,
                 sin_hour, cos_hour, rate_deviation]::DOUBLE[]) AS v,
         unnest(range(14)) AS p
  FROM labelled_windows
), z AS (
  SELECT x.row_id, x.p, (x.v - m.value) / CASE WHEN s.value = 0 THEN 1 ELSE s.value END AS z
  FROM x JOIN terms m ON m.kind = 'mean' AND m.position = x.p JOIN terms s ON s.kind = 'scale' AND s.position = x.p
), nulls AS (
  SELECT row_id, count(*) FILTER (WHERE z IS NULL) AS missing FROM z GROUP BY row_id
), d AS (
  SELECT z.row_id, l.position AS j, any_value(l.value) AS alpha, sum((z.z - l.vector[z.p + 1]) ^ 2) AS dist
  FROM z JOIN terms l ON l.kind = 'landmark' GROUP BY z.row_id, l.position
), mg AS (
  SELECT d.row_id, CASE WHEN n.missing > 0 THEN NULL ELSE c.b0 + sum(d.alpha * exp(-c.g * d.dist)) END AS margin,
         any_value(c.sa) AS sa, any_value(c.sb) AS sb
  FROM d JOIN nulls n USING (row_id), consts c GROUP BY d.row_id, n.missing, c.b0
)
SELECT row_id, margin, 1 / (1 + exp(sa * margin + sb)) AS p_attack,
       CASE WHEN margin IS NULL THEN NULL WHEN margin > 0 THEN 1 ELSE 0 END AS prediction,
       CASE WHEN margin IS NULL THEN NULL WHEN margin > 0 THEN 'ATTACK' ELSE 'NORMAL' END AS verdict,
       greatest(1 / (1 + exp(sa * margin + sb)), 1 - 1 / (1 + exp(sa * margin + sb))) AS confidence
FROM mg
