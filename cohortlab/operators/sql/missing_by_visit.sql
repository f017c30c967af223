-- with: measured
SELECT study_id, variable, CAST(count(*) AS BIGINT) AS n_events,
  string_agg(CAST(n AS VARCHAR), ' / ' ORDER BY list_position(['prescreening', 'screening', 'baseline', 'week_4', 'week_8', 'month_3', 'month_6', 'lost_to_follow_up'], event)) AS missing_text
FROM (
  SELECT study_id, event, count_if(height IS NULL) AS height, count_if(weight IS NULL) AS weight, count_if(bmi IS NULL) AS bmi,
    count_if(sbp IS NULL) AS sbp, count_if(dbp IS NULL) AS dbp
  FROM measured GROUP BY study_id, event
) UNPIVOT (n FOR variable IN (height, weight, bmi, sbp, dbp))
GROUP BY study_id, variable
