-- with: current
rollup AS (
  SELECT study_id, record_id, max(as_of) AS as_of,
    bool_or(event = 'prescreening') AS prescreened,
    bool_or(met_incl = 1) AS met_inclusion,
    bool_or(screening = 1) AS scheduled,
    bool_or(event = 'screening') AS screened,
    bool_or(eligible = 1) AS eligible,
    bool_or(consent = 1) AS consented,
    bool_or(randomize = 1) AS randomized,
    max("group") AS "group",
    bool_or(event = 'lost_to_follow_up' AND drop_info IN (1, 2, 3)) AS left_study,
    max(visit_date) FILTER (WHERE event = 'prescreening') AS prescreening_date,
    max(visit_date) FILTER (WHERE event = 'screening') AS screening_date,
    max(visit_date) FILTER (WHERE event = 'baseline') AS baseline_date,
    max(visit_date) FILTER (WHERE event = 'week_4') AS week_4_date,
    max(visit_date) FILTER (WHERE event = 'week_8') AS week_8_date,
    max(visit_date) FILTER (WHERE event = 'month_3') AS month_3_date,
    max(visit_date) FILTER (WHERE event = 'month_6') AS month_6_date,
    max(visit_date) FILTER (WHERE event = 'lost_to_follow_up') AS lost_to_follow_up_date,
    max(bmi) FILTER (WHERE event = 'screening') AS bmi,
    max(sbp) FILTER (WHERE event = 'screening') AS sbp,
    max(dbp) FILTER (WHERE event = 'screening') AS dbp,
    max(site) FILTER (WHERE event = 'screening') AS screening_site
  FROM current GROUP BY study_id, record_id
)
