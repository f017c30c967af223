-- with: crosstab
SELECT coalesce(a.study_id, b.study_id) AS study_id, coalesce(a.variable, b.variable) AS variable, coalesce(a.level, b.level) AS level,
  a.n AS n_left, a.col_pct AS pct_left, b.n AS n_right, b.col_pct AS pct_right
FROM (SELECT * FROM crosstab WHERE "group" = 1 AND n > 0) a
FULL OUTER JOIN (SELECT * FROM crosstab WHERE "group" = 2 AND n > 0) b
  ON a.study_id = b.study_id AND a.variable = b.variable AND a.level = b.level
