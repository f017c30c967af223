-- with: roster
SELECT study_id, record_id,
  row_number() OVER (PARTITION BY study_id ORDER BY start ASC NULLS LAST, record_id) AS subject,
  start, "end",
  CAST(CASE WHEN start IS NOT NULL THEN date_diff('day', start, coalesce("end", as_of)) END AS INTEGER) AS days_in,
  completed, status
FROM roster
