-- with: current
SELECT study_id, record_id, event,
  screening = 1 AS scheduled, consent = 1 AS consented, randomize = 1 AS randomized,
  CASE WHEN drop_info IN (1, 2) THEN true WHEN drop_info IS NOT NULL THEN false END AS dropped,
  coalesce(drop_info = 3, false) AS death
FROM current
