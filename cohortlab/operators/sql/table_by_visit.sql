-- with: measured
SELECT study_id, variable, event, CASE WHEN event = 'screening' THEN 'Baseline' ELSE e.display_name END AS visit,
  CAST(count(value) AS BIGINT) AS n, CAST(count_if(value IS NULL) AS BIGINT) AS n_missing, avg(value) AS mean, stddev_samp(value) AS sd,
  quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
FROM (SELECT study_id, event, height, weight, bmi, sbp, dbp FROM measured) UNPIVOT INCLUDE NULLS (value FOR variable IN (height, weight, bmi, sbp, dbp))
LEFT JOIN event_schedule e ON e.event_name = event
GROUP BY study_id, variable, event, e.display_name
