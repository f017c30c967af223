-- with: roster
months AS (
  SELECT s.study_id, CAST(date_trunc('month', p.start_date) AS DATE) AS start_month, CAST(date_trunc('month', s.as_of) AS DATE) AS asof_month,
    p.start_date, p.goal, p.deadline
  FROM (SELECT study_id, max(as_of) AS as_of FROM rollup GROUP BY study_id) s JOIN study_params p USING (study_id)
  WHERE date_trunc('month', s.as_of) > date_trunc('month', p.start_date)
),
grid AS (
  SELECT study_id, CAST(unnest(generate_series(start_month, CAST(asof_month - INTERVAL 1 MONTH AS DATE), INTERVAL 1 MONTH)) AS DATE) AS month FROM months
),
base_counts AS (
  SELECT r.study_id, CAST(date_trunc('month', baseline_date) AS DATE) AS month, count(*) AS n
  FROM roster r JOIN months m USING (study_id)
  WHERE baseline_date IS NOT NULL AND date_trunc('month', baseline_date) < m.asof_month
  GROUP BY ALL
),
monthly AS (
  SELECT coalesce(g.study_id, c.study_id) AS study_id, coalesce(g.month, c.month) AS month,
    last_day(coalesce(g.month, c.month)) AS month_end, CAST(coalesce(c.n, 0) AS BIGINT) AS n
  FROM grid g FULL OUTER JOIN base_counts c ON g.study_id = c.study_id AND g.month = c.month
)
