-- with: roster
SELECT study_id, record_id, event, variable, field_label AS label, value,
  CASE variable WHEN 'height' THEN 'cm' WHEN 'weight' THEN 'kg' WHEN 'bmi' THEN 'kg/m2' WHEN 'sbp' THEN 'mmHg' WHEN 'dbp' THEN 'mmHg' END AS unit,
  CAST(days + CASE WHEN days >= 0 THEN 1 ELSE 0 END AS INTEGER) AS study_day,
  event_ord = min(event_ord) OVER w AS is_baseline, value - arg_min(value, event_ord) OVER w AS change
FROM (
  SELECT c.study_id, c.record_id, event, event_ord, date_diff('day', r.start, visit_date) AS days,
    unnest(['height', 'weight', 'bmi', 'sbp', 'dbp', 'quest1', 'quest2', 'self_report1', 'self_report2']) AS variable,
    unnest([height * 2.54, weight * 0.45359237, c.bmi, c.sbp, c.dbp, c.quest1, c.quest2, self_report1, self_report2]) AS value
  FROM current c JOIN roster r ON c.study_id = r.study_id AND c.record_id = r.record_id
) JOIN field_dictionary USING (variable)
WHERE value IS NOT NULL
WINDOW w AS (PARTITION BY study_id, record_id, variable)
