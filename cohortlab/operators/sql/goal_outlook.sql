-- with: forecast, completion
SELECT f.study_id, basis, goal, goal - f.n_roster AS remaining, f.pace, goal_date, goal_date <= deadline AS on_time,
  CASE WHEN f.months_left > 0 THEN (goal - f.n_roster) / f.months_left END AS required_pace, recent[1] AS n_last, recent[2] AS n_second, recent[3] AS n_third
FROM (
  SELECT *, CASE WHEN pace <> 0 AND days < date_diff('day', as_of, DATE '9999-12-31') + 1 THEN CAST(as_of + CAST(floor(days) AS INTEGER) AS DATE) END AS goal_date
  FROM (
    SELECT f.* EXCLUDE (goal_date), s.as_of, p.deadline, g.basis, g.goal, m.recent, (g.goal - f.n_baselines) / nullif(f.pace, 0) * (365.25 / 12) AS days
    FROM forecast f JOIN (SELECT study_id, max(as_of) AS as_of FROM rollup GROUP BY study_id) s USING (study_id)
    LEFT JOIN study_params p USING (study_id)
    LEFT JOIN (SELECT study_id, list(n ORDER BY month DESC) AS recent FROM monthly GROUP BY study_id) m USING (study_id)
    JOIN (
      SELECT study_id, 'planned' AS basis, CAST(goal AS BIGINT) AS goal FROM forecast LEFT JOIN study_params USING (study_id)
      UNION ALL SELECT study_id, 'revised', new_goal FROM forecast LEFT JOIN completion USING (study_id)
    ) g USING (study_id)
  )
) f
