-- with: frame
SELECT study_id, variable, level, n,
  CAST(row_number() OVER (PARTITION BY study_id, variable ORDER BY n DESC, CAST(level AS BLOB)) AS INTEGER) AS level_ord
FROM (
  SELECT study_id, variable, level, count(*) AS n FROM (
    UNPIVOT (
      SELECT c.study_id, p.sex_label,
        (SELECT max(label) FROM codebook k WHERE k.variable = 'race' AND k.code = CAST(c.race AS VARCHAR)) AS race_label,
        (SELECT max(label) FROM codebook k WHERE k.variable = 'ethnicity' AND k.code = CAST(c.ethnicity AS VARCHAR)) AS ethnicity_label,
        p.race_eth
      FROM current c JOIN pre p USING (study_id, record_id) WHERE c.event = 'prescreening'
    ) ON sex_label, race_label, ethnicity_label, race_eth INTO NAME variable VALUE level
  ) WHERE level IS NOT NULL GROUP BY ALL
)
