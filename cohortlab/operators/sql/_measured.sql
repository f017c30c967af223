-- with: rollup
measured AS (
  SELECT c.study_id, c.record_id, c.event, c.height, c.weight, c.bmi, c.sbp, c.dbp
  FROM current c JOIN rollup r USING (study_id, record_id)
  WHERE r.randomized AND c.event IN ('screening', 'week_8', 'month_6') AND coalesce(c.height, c.weight, c.bmi, c.sbp, c.dbp) IS NOT NULL
)
