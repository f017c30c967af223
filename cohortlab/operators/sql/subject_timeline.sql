-- with: roster
SELECT study_id, record_id, status, baseline_day, week_4_day, week_8_day, month_3_day, month_6_day, exit_day, now_day,
  CASE WHEN coalesce(baseline_day, week_4_day, week_8_day, month_3_day, month_6_day, exit_day, now_day) IS NOT NULL
       THEN least(baseline_day, week_4_day, week_8_day, month_3_day, month_6_day, exit_day, now_day) END AS first_day,
  CASE WHEN coalesce(baseline_day, week_4_day, week_8_day, month_3_day, month_6_day, exit_day, now_day) IS NOT NULL
       THEN greatest(baseline_day, week_4_day, week_8_day, month_3_day, month_6_day, exit_day, now_day) END AS last_day,
  CAST(last_stage AS INTEGER) AS last_stage
FROM (
  SELECT *,
    CAST(date_diff('day', start, baseline_date) AS INTEGER) AS baseline_day,
    CAST(date_diff('day', start, week_4_date) AS INTEGER) AS week_4_day,
    CAST(date_diff('day', start, week_8_date) AS INTEGER) AS week_8_day,
    CAST(date_diff('day', start, month_3_date) AS INTEGER) AS month_3_day,
    CAST(date_diff('day', start, month_6_date) AS INTEGER) AS month_6_day,
    CAST(date_diff('day', start, lost_to_follow_up_date) AS INTEGER) AS exit_day,
    CAST(CASE WHEN status = 'Active' THEN date_diff('day', start, as_of) END AS INTEGER) AS now_day
  FROM roster
)
