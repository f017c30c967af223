-- with: current
labelled AS (
  SELECT study_id, record_id, event,
    (SELECT max(label) FROM codebook k WHERE k.variable = 'sex' AND k.code = CAST(c.sex AS VARCHAR)) AS sex_label,
    (SELECT max(label) FROM codebook k WHERE k.variable = 'race' AND k.code = CAST(c.race AS VARCHAR)) AS race_label,
    (SELECT max(label) FROM codebook k WHERE k.variable = 'ethnicity' AND k.code = CAST(c.ethnicity AS VARCHAR)) AS ethnicity_label,
    (SELECT max(label) FROM codebook k WHERE k.variable = 'hypo' AND k.code = CAST(c.hypo AS VARCHAR)) AS hypo_label,
    (SELECT max(label) FROM codebook k WHERE k.variable = 'htn' AND k.code = CAST(c.htn AS VARCHAR)) AS htn_label,
    (SELECT max(label) FROM codebook k WHERE k.variable = 'eligible' AND k.code = CAST(c.eligible AS VARCHAR)) AS eligible_label,
    (SELECT max(label) FROM codebook k WHERE k.variable = 'consent' AND k.code = CAST(c.consent AS VARCHAR)) AS consent_label,
    (SELECT max(label) FROM codebook k WHERE k.variable = 'randomize' AND k.code = CAST(c.randomize AS VARCHAR)) AS randomize_label,
    (SELECT max(label) FROM codebook k WHERE k.variable = 'drop_info' AND k.code = CAST(c.drop_info AS VARCHAR)) AS drop_info_label
  FROM current c
)
