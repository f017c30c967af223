-- with: roster
SELECT study_id, day, retained, completed, retained - completed AS on_study FROM (
  SELECT study_id, day, CAST(sum(r) OVER w AS BIGINT) AS retained, CAST(sum(c) OVER w AS BIGINT) AS completed
  FROM (
    SELECT study_id, day, sum(r) AS r, sum(c) AS c FROM (
      SELECT study_id, day, r, c FROM (
        SELECT study_id, as_of, start AS day, 1 AS r, 0 AS c FROM roster WHERE start IS NOT NULL
        UNION ALL SELECT study_id, as_of, "end", -1, 0 FROM roster WHERE start IS NOT NULL AND status = 'Did Not Complete'
        UNION ALL SELECT study_id, as_of, "end", 0, 1 FROM roster WHERE start IS NOT NULL AND status = 'Completed'
      ) WHERE day IS NOT NULL AND day <= as_of
      UNION ALL SELECT study_id, max(as_of), 0, 0 FROM roster WHERE start IS NOT NULL GROUP BY study_id
    ) GROUP BY study_id, day
  ) WINDOW w AS (PARTITION BY study_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
