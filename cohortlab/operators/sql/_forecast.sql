-- with: counts, pace
latest_pace AS (SELECT study_id, arg_max(pace, month) AS pace FROM pace WHERE pace IS NOT NULL GROUP BY study_id),
forecast AS (
  SELECT study_id, pace, n_roster, n_baselines, months_left,
    CASE WHEN pace IS NOT NULL AND pace <> 0 THEN CAST(as_of + CAST(floor((goal - n_baselines) / pace * (365.25 / 12)) AS INTEGER) AS DATE) END AS goal_date,
    CAST(floor(pace * months_left + n_roster) AS BIGINT) AS by_deadline,
    CASE WHEN months_left > 0 THEN (goal - n_roster) / months_left END AS required_pace
  FROM (
    SELECT s.study_id, s.as_of, l.pace, p.goal, CAST(coalesce(c.n_roster, 0) AS BIGINT) AS n_roster,
      CAST(coalesce(c.n_baselines, 0) AS BIGINT) AS n_baselines,
      date_diff('day', s.as_of, p.deadline) / (365.25 / 12) AS months_left
    FROM studies s LEFT JOIN latest_pace l USING (study_id) LEFT JOIN roster_counts c USING (study_id) LEFT JOIN study_params p USING (study_id)
  )
)
