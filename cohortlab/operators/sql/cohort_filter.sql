-- with: rollup
SELECT c.study_id, c.record_id, c.event, c.visit_date, r."group"
FROM current c JOIN rollup r USING (study_id, record_id) WHERE r.randomized
