-- with: roster
pre AS (
  SELECT study_id, record_id,
    CASE WHEN b IS NULL OR visit_date IS NULL OR visit_date < b THEN NULL
         ELSE floor(m / 12) + (m % 12) / 12.0 + date_diff('day', CAST(b + to_months(CAST(m AS INTEGER)) AS DATE), visit_date) / 365.25 END AS age,
    (SELECT max(label) FROM codebook k WHERE k.variable = 'sex' AND k.code = CAST(sex AS VARCHAR)) AS sex_label,
    CASE WHEN ethnicity = 2 THEN 'Hispanic/Latino'
         WHEN race = 6 THEN 'Other'
         WHEN race = 8 OR ethnicity = 3 THEN 'Declined'
         WHEN rl IS NULL OR el IS NULL THEN NULL
         ELSE rl || ', Non-Hispanic/Latino' END AS race_eth
  FROM (
    SELECT *, CASE WHEN CAST(b + to_months(CAST(g AS INTEGER)) AS DATE) > visit_date THEN g - 1 ELSE g END AS m
    FROM (
      SELECT *, (year(visit_date) - year(b)) * 12 + (month(visit_date) - month(b)) AS g,
        (SELECT max(label) FROM codebook k WHERE k.variable = 'race' AND k.code = CAST(race AS VARCHAR)) AS rl,
        (SELECT max(label) FROM codebook k WHERE k.variable = 'ethnicity' AND k.code = CAST(ethnicity AS VARCHAR)) AS el
      FROM (SELECT *, CAST(try_strptime(nullif(dob, ''), '%Y-%m-%d') AS DATE) AS b FROM current WHERE event = 'prescreening')
    )
  )
),
frame AS (
  SELECT r.study_id, r.record_id, r."group", r.screening_site AS site, p.age, r.bmi, r.sbp, r.dbp, p.sex_label, p.race_eth,
    CASE WHEN r.bmi IS NULL THEN NULL WHEN r.bmi < 18.5 THEN 'Underweight' WHEN r.bmi < 25 THEN 'Normal'
         WHEN r.bmi < 30 THEN 'Overweight' ELSE 'Obese' END AS bmi_band
  FROM roster r LEFT JOIN pre p USING (study_id, record_id)
)
