-- with: current
SELECT study_id, site, event, count("offset") AS n_visits, count(*) - count("offset") AS n_undated,
  count(*) FILTER (WHERE "offset" < planned - 3) AS n_early, count(*) FILTER (WHERE "offset" > planned + 3) AS n_late,
  CASE WHEN count("offset") > 0 THEN 100.0 * count(*) FILTER (WHERE abs("offset" - planned) > 3) / count("offset") END AS pct_outside
FROM (
  SELECT c.study_id, c.site, c.event, e.planned_offset_days AS planned, date_diff('day', s.visit_date, c.visit_date) AS "offset"
  FROM current c JOIN event_schedule e ON e.event_name = c.event AND e.planned_offset_days IS NOT NULL
  LEFT JOIN (SELECT * FROM current WHERE event = 'screening') s ON s.study_id = c.study_id AND s.record_id = c.record_id
  WHERE c.event <> 'screening'
)
GROUP BY study_id, site, event
