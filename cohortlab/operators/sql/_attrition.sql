-- with: roster
stage_counts AS (
  SELECT r.study_id, s.stage,
    count(*) FILTER (WHERE r.status = 'Did Not Complete' AND r.last_stage = s.stage) AS dropped,
    count(*) FILTER (WHERE r.status <> 'Did Not Complete' AND r.last_stage = s.stage) AS pending,
    count(*) FILTER (WHERE r.last_stage > s.stage) AS past
  FROM roster r, (SELECT unnest([1, 2, 3]) AS stage) s
  GROUP BY r.study_id, s.stage
),
attrition AS (
  SELECT study_id, stage, dropped, pending, total, reached, drop_rate, cont_rate,
    CASE WHEN count(*) FILTER (WHERE cont_rate IS NULL) OVER w = 0 THEN exp(sum(ln(cont_rate)) OVER w) END AS overall
  FROM (
    SELECT *, CASE WHEN stage < 3 AND dropped = 0 AND total > 0 THEN 1 - 0.5 / total ELSE 1 - drop_rate END AS cont_rate
    FROM (
      SELECT study_id, CAST(stage AS INTEGER) AS stage, CAST(dropped AS BIGINT) AS dropped, CAST(pending AS BIGINT) AS pending,
        CAST(dropped + past AS BIGINT) AS total, CAST(dropped + past + pending AS BIGINT) AS reached,
        CASE WHEN stage = 3 THEN 0.0 WHEN dropped + past > 0 THEN dropped / (dropped + past) END AS drop_rate
      FROM stage_counts
    )
  )
  WINDOW w AS (PARTITION BY study_id ORDER BY stage ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
