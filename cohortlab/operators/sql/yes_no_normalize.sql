-- with: labelled
SELECT l.study_id, record_id, event,
  CASE WHEN k.b1 THEN CASE randomize_label WHEN 'Checked' THEN 'Yes' WHEN 'Unchecked' THEN 'No' ELSE randomize_label END ELSE randomize_label END AS randomize_label,
  CASE WHEN k.b2 THEN CASE eligible_label WHEN 'Checked' THEN 'Yes' WHEN 'Unchecked' THEN 'No' ELSE eligible_label END ELSE eligible_label END AS eligible_label,
  CASE WHEN k.b3 THEN CASE consent_label WHEN 'Checked' THEN 'Yes' WHEN 'Unchecked' THEN 'No' ELSE consent_label END ELSE consent_label END AS consent_label,
  CASE WHEN k.b4 THEN CASE hypo_label WHEN 'Checked' THEN 'Yes' WHEN 'Unchecked' THEN 'No' ELSE hypo_label END ELSE hypo_label END AS hypo_label,
  CASE WHEN k.b5 THEN CASE htn_label WHEN 'Checked' THEN 'Yes' WHEN 'Unchecked' THEN 'No' ELSE htn_label END ELSE htn_label END AS htn_label
FROM labelled l JOIN (
  SELECT study_id,
    bool_and(randomize_label IS NULL OR randomize_label IN ('Checked', 'Unchecked')) AS b1,
    bool_and(eligible_label IS NULL OR eligible_label IN ('Checked', 'Unchecked')) AS b2,
    bool_and(consent_label IS NULL OR consent_label IN ('Checked', 'Unchecked')) AS b3,
    bool_and(hypo_label IS NULL OR hypo_label IN ('Checked', 'Unchecked')) AS b4,
    bool_and(htn_label IS NULL OR htn_label IN ('Checked', 'Unchecked')) AS b5
  FROM labelled GROUP BY study_id
) k USING (study_id)
