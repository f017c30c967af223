-- with: current
SELECT study_id, record_id, event, bmi,
  CASE WHEN bmi IS NULL THEN NULL WHEN bmi < 18.5 THEN 'Underweight' WHEN bmi < 25 THEN 'Normal'
       WHEN bmi < 30 THEN 'Overweight' ELSE 'Obese' END AS bmi_band,
  CAST(CASE WHEN bmi IS NULL THEN NULL WHEN bmi < 18.5 THEN 2 WHEN bmi < 25 THEN 1
       WHEN bmi < 30 THEN 3 ELSE 4 END AS INTEGER) AS band_ord
FROM current WHERE event IN ('screening', 'week_8', 'month_6')
