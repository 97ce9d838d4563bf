WITH r AS (SELECT s.p_attack, l.label FROM scored s JOIN labelled_windows l USING (row_id) WHERE s.margin IS NOT NULL),
pos AS (SELECT p_attack FROM r WHERE label = 1), neg AS (SELECT p_attack FROM r WHERE label = 0)
SELECT CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0 THEN
         (SELECT sum(CASE WHEN p.p_attack > n.p_attack THEN 1.0 WHEN p.p_attack = n.p_attack THEN 0.5 ELSE 0 END) FROM pos p, neg n)
         / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS auc,
       (SELECT count(*) FROM pos) AS positives, (SELECT count(*) FROM neg) AS negatives
