-- with: frame
, ages AS (SELECT study_id, record_id, age FROM pre),
coded AS (
  SELECT study_id, record_id, event, site, variable, code
  FROM (
    UNPIVOT (SELECT study_id, record_id, event, site, sex, race, ethnicity, incl1, incl2, incl3, incl4, met_incl, screening, hypo, htn,
               eligible, consent, randomize, "group", drop_info FROM current)
    ON sex, race, ethnicity, incl1, incl2, incl3, incl4, met_incl, screening, hypo, htn, eligible, consent, randomize, "group", drop_info
    INTO NAME variable VALUE code
  )
)
SELECT study_id, record_id, event, 'unknown_code' AS rule, variable, site FROM coded c
WHERE NOT EXISTS (SELECT 1 FROM codebook k WHERE k.variable = c.variable AND k.code = CAST(c.code AS VARCHAR))
UNION ALL SELECT study_id, record_id, event, 'no_date', 'visit_date', site FROM current WHERE visit_date IS NULL
UNION ALL SELECT study_id, record_id, event, 'after_export', 'visit_date', site FROM current WHERE visit_date > as_of
UNION ALL SELECT study_id, record_id, event, 'out_of_order', 'visit_date', site FROM current c WHERE EXISTS (
  SELECT 1 FROM current o WHERE o.study_id = c.study_id AND o.record_id = c.record_id AND o.event_ord < c.event_ord AND o.visit_date > c.visit_date)
UNION ALL SELECT c.study_id, c.record_id, event, 'wrong_age', 'age_sc', site FROM current c JOIN ages a USING (study_id, record_id) WHERE abs(age_sc - age) > 1
UNION ALL SELECT study_id, record_id, event, 'wrong_bmi', 'bmi', site FROM current WHERE height > 0 AND abs(bmi - 703 * weight / (height * height)) > 1
UNION ALL SELECT study_id, record_id, event, 'wrong_inclusion', 'met_incl', site FROM current WHERE met_incl = 1 AND least(incl1, incl2, incl3, incl4) = 0
UNION ALL SELECT study_id, record_id, event, 'not_eligible', 'randomize', site FROM current WHERE randomize = 1 AND least(eligible, consent) = 0
