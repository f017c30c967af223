-- with: counts
rates AS (
  SELECT s.study_id, CAST(coalesce(c.n_roster, 0) AS BIGINT) AS n_roster,
    date_diff('day', p.start_date, s.as_of) / (365.25 / 12) AS months_elapsed,
    CASE WHEN date_diff('day', p.start_date, s.as_of) > 0 THEN coalesce(c.n_roster, 0) / (date_diff('day', p.start_date, s.as_of) / (365.25 / 12)) END AS overall_rate,
    CAST(coalesce(c.n_recent, 0) AS BIGINT) AS n_recent,
    coalesce(c.n_recent, 0) / 3.0 AS recent_rate
  FROM studies s LEFT JOIN roster_counts c USING (study_id) LEFT JOIN study_params p USING (study_id)
)
