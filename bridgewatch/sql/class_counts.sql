SELECT label, count(*) AS rows FROM labelled_windows GROUP BY ROLLUP (label)
