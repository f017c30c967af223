files AS (
  SELECT study_id, source_file,
         try_strptime(regexp_extract(source_file, '_DATA_(\d{4}-\d{2}-\d{2})_(\d{4})', 1) || ' ' ||
                      regexp_extract(source_file, '_DATA_(\d{4}-\d{2}-\d{2})_(\d{4})', 2), '%Y-%m-%d %H%M') AS export_ts
  FROM (SELECT DISTINCT study_id, source_file FROM visit_export)
),
newest AS (
  SELECT study_id, arg_max(source_file, export_ts) AS source_file, CAST(max(export_ts) AS DATE) AS as_of
  FROM files GROUP BY study_id
),
newest_rows AS (
  SELECT v.*, n.as_of FROM visit_export v JOIN newest n USING (study_id, source_file)
),
versions AS (
  SELECT *, regexp_replace(redcap_event_name, '_arm_1$', '') AS event, count(*) AS n_copies
  FROM newest_rows GROUP BY ALL
),
conflicts AS (
  SELECT study_id, record_id, event, count(*) AS n_versions, sum(n_copies) AS n_rows
  FROM versions GROUP BY study_id, record_id, event HAVING count(*) > 1
),
current AS (
  SELECT nullif(v.study_id, '') AS study_id, nullif(v.record_id, '') AS record_id, nullif(v.event, '') AS event,
    CAST(list_position(['prescreening', 'screening', 'baseline', 'week_4', 'week_8', 'month_3', 'month_6', 'lost_to_follow_up'], v.event) AS INTEGER) AS event_ord,
    v.as_of, nullif(redcap_data_access_group, '') AS site,
    CAST(try_strptime(nullif(date, ''), '%Y-%m-%d') AS DATE) AS visit_date,
    nullif(dob, '') AS dob, age_sc, sex, height, weight, bmi, race, ethnicity, q1, q2,
    incl1, incl2, incl3, incl4, met_incl, screening, sbp, dbp, hypo, htn, eligible, consent, randomize, "group",
    quest1, quest2, self_report1, self_report2, drop_info, nullif(visit_notes, '') AS visit_notes
  FROM versions v ANTI JOIN conflicts c ON v.study_id = c.study_id AND v.record_id = c.record_id AND v.event = c.event
)
