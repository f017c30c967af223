-- with: frame
SELECT study_id, variable, n_missing, n_total, footnote FROM (
  SELECT study_id, n_total,
    concat_ws(', ', CASE WHEN age > 0 THEN 'age (' || age || ')' END, CASE WHEN bmi > 0 THEN 'bmi (' || bmi || ')' END,
      CASE WHEN sbp > 0 THEN 'sbp (' || sbp || ')' END, CASE WHEN dbp > 0 THEN 'dbp (' || dbp || ')' END,
      CASE WHEN sex_label > 0 THEN 'sex_label (' || sex_label || ')' END, CASE WHEN race_eth > 0 THEN 'race_eth (' || race_eth || ')' END,
      CASE WHEN bmi_band > 0 THEN 'bmi_band (' || bmi_band || ')' END) AS footnote,
    age, bmi, sbp, dbp, sex_label, race_eth, bmi_band
  FROM (
    SELECT study_id, count(*) AS n_total, count_if(age IS NULL) AS age, count_if(bmi IS NULL) AS bmi, count_if(sbp IS NULL) AS sbp,
      count_if(dbp IS NULL) AS dbp, count_if(sex_label IS NULL) AS sex_label, count_if(race_eth IS NULL) AS race_eth, count_if(bmi_band IS NULL) AS bmi_band
    FROM frame GROUP BY study_id
  )
) UNPIVOT (n_missing FOR variable IN (age, bmi, sbp, dbp, sex_label, race_eth, bmi_band))
