-- with: rollup
SELECT study_id, series, day, CAST(n AS BIGINT) AS n,
  CAST(sum(n) OVER (PARTITION BY study_id, series ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum
FROM (
  SELECT study_id, series, day, sum(n) AS n FROM (
    SELECT study_id, series, day, 1 AS n FROM (
      SELECT study_id, as_of, 'met_inclusion' AS series, prescreening_date AS day, coalesce(met_inclusion, false) AS on_ FROM rollup
      UNION ALL SELECT study_id, as_of, 'screened', screening_date, coalesce(screened, false) FROM rollup
      UNION ALL SELECT study_id, as_of, 'eligible', screening_date, coalesce(eligible, false) FROM rollup
      UNION ALL SELECT study_id, as_of, 'randomized', screening_date, coalesce(randomized, false) FROM rollup
    ) WHERE on_ AND day IS NOT NULL AND day <= as_of
    UNION ALL
    SELECT study_id, unnest(['met_inclusion', 'screened', 'eligible', 'randomized']), max(as_of), 0 FROM rollup GROUP BY study_id
  ) GROUP BY ALL
)
