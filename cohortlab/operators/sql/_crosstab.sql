-- with: frame
ct_counts AS (
  SELECT study_id, variable, level, "group", count(*) AS n
  FROM (UNPIVOT (SELECT study_id, "group", sex_label, race_eth, bmi_band FROM frame WHERE "group" IN (1, 2))
        ON sex_label, race_eth, bmi_band INTO NAME variable VALUE level)
  WHERE level IS NOT NULL GROUP BY ALL
),
crosstab AS (
  SELECT study_id, variable, level, "group", n,
    CASE WHEN sum(n) OVER (PARTITION BY study_id, variable, "group") > 0 THEN 100.0 * n / sum(n) OVER (PARTITION BY study_id, variable, "group") END AS col_pct,
    CASE WHEN sum(n) OVER (PARTITION BY study_id, variable, level) > 0 THEN 100.0 * n / sum(n) OVER (PARTITION BY study_id, variable, level) END AS row_pct
  FROM (
    SELECT l.study_id, l.variable, l.level, CAST(g."group" AS INTEGER) AS "group", CAST(coalesce(c.n, 0) AS BIGINT) AS n
    FROM (SELECT DISTINCT study_id, variable, level FROM ct_counts) l CROSS JOIN (SELECT unnest([1, 2]) AS "group") g
    LEFT JOIN ct_counts c ON c.study_id = l.study_id AND c.variable = l.variable AND c.level = l.level AND c."group" = g."group"
  )
)
