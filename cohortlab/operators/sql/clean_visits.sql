-- with: frame
SELECT c.study_id, c.record_id, c.event, c.event_ord, c.visit_date, c.site, p.age,
  (SELECT max(label) FROM codebook k WHERE k.variable = 'sex' AND k.code = CAST(c.sex AS VARCHAR)) AS sex_label,
  p.race_eth,
  (SELECT max(label) FROM codebook k WHERE k.variable = 'group' AND k.code = CAST(c."group" AS VARCHAR)) AS group_label,
  c.bmi,
  CASE WHEN c.event NOT IN ('screening', 'week_8', 'month_6') OR c.bmi IS NULL THEN NULL WHEN c.bmi < 18.5 THEN 'Underweight'
       WHEN c.bmi < 25 THEN 'Normal' WHEN c.bmi < 30 THEN 'Overweight' ELSE 'Obese' END AS bmi_band,
  c.sbp, c.dbp, c.weight, c.quest1, c.quest2, c.self_report1, c.self_report2,
  c.screening = 1 AS scheduled, c.consent = 1 AS consented, c.randomize = 1 AS randomized,
  CASE WHEN c.drop_info IN (1, 2) THEN true WHEN c.drop_info IS NOT NULL THEN false END AS dropped,
  coalesce(c.drop_info = 3, false) AS death
FROM current c LEFT JOIN pre p USING (study_id, record_id)
