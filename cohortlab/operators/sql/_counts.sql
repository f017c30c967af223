-- with: roster
studies AS (SELECT study_id, max(as_of) AS as_of FROM rollup GROUP BY study_id),
roster_counts AS (
  SELECT study_id, count(*) AS n_roster,
    count(*) FILTER (WHERE baseline_date IS NOT NULL AND baseline_date <= as_of) AS n_baselines,
    count(*) FILTER (WHERE date_diff('day', baseline_date, as_of) BETWEEN 0 AND 91.3125) AS n_recent,
    count(*) FILTER (WHERE status = 'Active') AS n_active,
    count(*) FILTER (WHERE status = 'Completed') AS n_completed,
    count(*) FILTER (WHERE status = 'Did Not Complete') AS n_not_completed
  FROM roster GROUP BY study_id
)
