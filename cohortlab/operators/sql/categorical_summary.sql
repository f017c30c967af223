-- with: frame
SELECT study_id, variable, level, n, 100.0 * n / n_valid AS pct, n_missing FROM (
  SELECT study_id, variable, level, n,
    sum(n) FILTER (WHERE level IS NOT NULL) OVER (PARTITION BY study_id, variable) AS n_valid,
    CAST(coalesce(sum(n) FILTER (WHERE level IS NULL) OVER (PARTITION BY study_id, variable), 0) AS BIGINT) AS n_missing
  FROM (
    SELECT study_id, variable, level, CAST(count(*) AS BIGINT) AS n
    FROM (SELECT study_id, sex_label, race_eth, bmi_band FROM frame) UNPIVOT INCLUDE NULLS (level FOR variable IN (sex_label, race_eth, bmi_band))
    GROUP BY ALL
  )
) WHERE level IS NOT NULL
