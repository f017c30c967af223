-- with: current
, sequence AS (
  SELECT *, row_number() OVER (PARTITION BY study_id ORDER BY export_ts) AS file_no, lead(export_ts) OVER (PARTITION BY study_id ORDER BY export_ts) AS next_ts
  FROM files
),
held AS (
  SELECT DISTINCT v.*, regexp_replace(redcap_event_name, '_arm_1$', '') AS event FROM visit_export v
),
single AS (
  SELECT h.study_id, h.record_id, h.event, s.file_no, s.export_ts, s.next_ts,
    to_json(struct_pack(a := h.redcap_data_access_group, b := h.date, c := h.dob, d := h.age_sc, e := h.sex, f := h.height,
      g := h.weight, i := h.bmi, j := h.race, k := h.ethnicity, l := h.q1, m := h.q2, n := [h.incl1, h.incl2, h.incl3, h.incl4, h.met_incl, h.screening],
      o := [h.sbp, h.dbp], p := [h.hypo, h.htn, h.eligible, h.consent, h.randomize, h."group"], q := [h.quest1, h.quest2, h.self_report1, h.self_report2],
      r := h.drop_info, s := h.prescreening_survey_timestamp, t := [h.prescreening_survey_complete, h.screening_visit_complete,
      h.questionnaires_complete, h.study_exit_complete], u := h.visit_notes)) AS content
  FROM held h JOIN sequence s USING (study_id, source_file)
  QUALIFY count(*) OVER (PARTITION BY h.study_id, h.source_file, h.record_id, h.event) = 1
),
runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY study_id, record_id, event ORDER BY file_no) AS version
  FROM (
    SELECT *, CASE WHEN lag(file_no) OVER w = file_no - 1 AND lag(content) OVER w = content THEN 0 ELSE 1 END AS starts
    FROM single WINDOW w AS (PARTITION BY study_id, record_id, event ORDER BY file_no)
  )
)
SELECT study_id, record_id, event, CAST(version AS INTEGER) AS version, min(export_ts) AS valid_from, CASE WHEN count(*) = count(next_ts) THEN max(next_ts) END AS valid_to, count(*) AS n_files
FROM runs GROUP BY study_id, record_id, event, version
