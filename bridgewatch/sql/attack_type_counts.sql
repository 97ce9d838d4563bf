SELECT attack_type, count(*) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, attack_type ASC) AS INTEGER) AS rank
FROM labelled_windows WHERE label = 1 GROUP BY attack_type
