-- with: frame
SELECT g.study_id, g.variable, g."group", CAST(coalesce(s.n, 0) AS BIGINT) AS n, s.mean, s.sd, s.median, s.q1, s.q3, s.min, s.max
FROM (
  SELECT study_id, v.variable, gr."group" FROM (SELECT DISTINCT study_id FROM frame),
    (SELECT unnest(['age', 'bmi', 'sbp', 'dbp']) AS variable) v, (SELECT unnest([1, 2, NULL]) AS "group") gr
) g LEFT JOIN (
  SELECT study_id, variable, grp AS "group", count(value) AS n, avg(value) AS mean, stddev_samp(value) AS sd,
    quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3, min(value) AS min, max(value) AS max
  FROM (
    SELECT study_id, variable, value, unnest(CASE WHEN "group" IN (1, 2) THEN ["group", NULL] ELSE [NULL] END) AS grp
    FROM (SELECT study_id, "group", age, bmi, sbp, dbp FROM frame) UNPIVOT INCLUDE NULLS (value FOR variable IN (age, bmi, sbp, dbp))
  ) GROUP BY ALL
) s ON g.study_id = s.study_id AND g.variable = s.variable AND g."group" IS NOT DISTINCT FROM s."group"
