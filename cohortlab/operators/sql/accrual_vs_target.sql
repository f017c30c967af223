-- with: roster
SELECT d.study_id, d.day, CAST(sum(n) OVER (PARTITION BY d.study_id ORDER BY d.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum,
  p.monthly_target * date_diff('day', p.start_date, d.day) / 30.4375 AS target
FROM (
  SELECT study_id, day, sum(n) AS n FROM (
    SELECT study_id, baseline_date AS day, 1 AS n FROM roster WHERE baseline_date IS NOT NULL AND baseline_date <= as_of
    UNION ALL SELECT study_id, max(as_of), 0 FROM roster GROUP BY study_id
  ) GROUP BY ALL
) d LEFT JOIN study_params p USING (study_id)
