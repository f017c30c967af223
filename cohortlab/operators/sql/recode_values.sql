-- with: labelled
SELECT study_id, record_id, event,
  CASE WHEN sex_label = 'Prefer not to answer' THEN NULL WHEN sex_label = 'Other' THEN 'Other or unknown' ELSE sex_label END AS sex_label,
  CASE WHEN race_label = 'Prefer not to answer' THEN NULL WHEN race_label = 'Other' THEN 'Other or unknown' ELSE race_label END AS race_label,
  CASE WHEN ethnicity_label = 'Prefer not to answer' THEN NULL WHEN ethnicity_label = 'Other' THEN 'Other or unknown' ELSE ethnicity_label END AS ethnicity_label,
  CASE WHEN drop_info_label = 'Prefer not to answer' THEN NULL WHEN drop_info_label = 'Other' THEN 'Other or unknown' ELSE drop_info_label END AS drop_info_label
FROM labelled
