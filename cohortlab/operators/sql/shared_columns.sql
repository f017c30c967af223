-- with: current
SELECT study_id, variable, n_events, events FROM (
  SELECT study_id, variable, count(*) AS n_events,
    list(event ORDER BY list_position(['prescreening', 'screening', 'baseline', 'week_4', 'week_8', 'month_3', 'month_6', 'lost_to_follow_up'], event)) AS events
  FROM (
    UNPIVOT (
      SELECT study_id, event, count(site) AS site, count(visit_date) AS visit_date, count(dob) AS dob, count(age_sc) AS age_sc,
        count(sex) AS sex, count(height) AS height, count(weight) AS weight, count(bmi) AS bmi, count(race) AS race,
        count(ethnicity) AS ethnicity, count(q1) AS q1, count(q2) AS q2, count(incl1) AS incl1, count(incl2) AS incl2,
        count(incl3) AS incl3, count(incl4) AS incl4, count(met_incl) AS met_incl, count(screening) AS screening,
        count(sbp) AS sbp, count(dbp) AS dbp, count(hypo) AS hypo, count(htn) AS htn, count(eligible) AS eligible,
        count(consent) AS consent, count(randomize) AS randomize, count("group") AS "group", count(quest1) AS quest1,
        count(quest2) AS quest2, count(self_report1) AS self_report1, count(self_report2) AS self_report2,
        count(drop_info) AS drop_info, count(visit_notes) AS visit_notes
      FROM current GROUP BY study_id, event
    ) ON COLUMNS(* EXCLUDE (study_id, event)) INTO NAME variable VALUE n_values
  ) WHERE n_values > 0 GROUP BY study_id, variable
) WHERE n_events >= 2
