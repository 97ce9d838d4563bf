SELECT count(*) AS rows, count(*) FILTER (WHERE s.prediction = l.label) AS correct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE s.prediction = l.label) / count(*) END AS accuracy
FROM scored s JOIN labelled_windows l USING (row_id) WHERE s.margin IS NOT NULL
