-- with: attrition
completion AS (
  SELECT study_id, expected, overall_1, need,
    CASE WHEN need IS NOT NULL THEN CAST(greatest(n_roster + need, goal) AS BIGINT) END AS new_goal
  FROM (
    SELECT a.*, p.goal,
      CASE WHEN overall_1 IS NOT NULL AND overall_1 <> 0 THEN CAST(greatest(0, ceil((p.completion_goal - expected) / overall_1)) AS BIGINT) END AS need
    FROM (
      SELECT study_id, sum(overall * pending) AS expected, max(overall) FILTER (WHERE stage = 1) AS overall_1, sum(dropped + pending) AS n_roster
      FROM attrition GROUP BY study_id
    ) a LEFT JOIN study_params p USING (study_id)
  )
)
