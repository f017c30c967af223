-- with: rollup
roster AS (
  SELECT *, screening_date AS start, coalesce(month_6_date, lost_to_follow_up_date) AS "end",
    month_6_date IS NOT NULL AS completed,
    CASE WHEN month_6_date IS NOT NULL THEN 'Completed'
         WHEN coalesce(left_study, false) THEN 'Did Not Complete' ELSE 'Active' END AS status,
    CASE WHEN month_6_date IS NOT NULL THEN 3 WHEN week_8_date IS NOT NULL THEN 2 ELSE 1 END AS last_stage
  FROM rollup WHERE randomized
)
