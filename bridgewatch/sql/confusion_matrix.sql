SELECT count(*) FILTER (WHERE l.label = 0 AND s.prediction = 0) AS tn,
       count(*) FILTER (WHERE l.label = 0 AND s.prediction = 1) AS fp,
       count(*) FILTER (WHERE l.label = 1 AND s.prediction = 0) AS fn,
       count(*) FILTER (WHERE l.label = 1 AND s.prediction = 1) AS tp
FROM scored s JOIN labelled_windows l USING (row_id) WHERE s.margin IS NOT NULL
