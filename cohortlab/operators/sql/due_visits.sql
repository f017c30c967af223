-- with: roster
SELECT study_id, record_id, event_name AS event, screening_site AS site, CAST(start + planned_offset_days AS DATE) AS due_date, CAST(left_ AS INTEGER) AS days_left,
  CASE WHEN later THEN 'missed' WHEN left_ < -3 THEN 'overdue' WHEN left_ <= 14 THEN 'due' ELSE 'later' END AS state
FROM (
  SELECT r.*, s.event_name, s.planned_offset_days, date_diff('day', as_of, CAST(start + planned_offset_days AS DATE)) AS left_,
    EXISTS (
      SELECT 1 FROM current c JOIN event_schedule l ON c.event = l.event_name
      WHERE c.study_id = r.study_id AND c.record_id = r.record_id AND l.planned_offset_days > 0 AND l.event_ord > s.event_ord
    ) AS later
  FROM roster r JOIN event_schedule s ON s.planned_offset_days > 0
  WHERE status = 'Active' AND start IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM current c WHERE c.study_id = r.study_id AND c.record_id = r.record_id AND c.event = s.event_name)
)
