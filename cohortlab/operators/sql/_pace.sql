-- with: monthly
pace_base AS (
  SELECT m.*, p.goal,
    CAST(sum(m.n) OVER (PARTITION BY m.study_id ORDER BY m.month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum,
    CAST(CASE WHEN m.month >= date_trunc('month', p.start_date)
         THEN (year(m.month) - year(p.start_date)) * 12 + month(m.month) - month(p.start_date) + 1 END AS INTEGER) AS month_index
  FROM monthly m JOIN study_params p USING (study_id)
),
pace AS (
  SELECT study_id, month, n, cum, month_index, pace, days,
    CASE WHEN pace IS NOT NULL AND pace <> 0 THEN CAST(month_end + CAST(floor(days) AS INTEGER) AS DATE) END AS finish
  FROM (
    SELECT *, CASE WHEN pace <> 0 THEN (goal - cum) / pace * (365.25 / 12) END AS days
    FROM (
      SELECT *, CASE WHEN month_index IS NOT NULL THEN sum(n * month_index) OVER w / sum(month_index) OVER w END AS pace
      FROM pace_base
      WINDOW w AS (PARTITION BY study_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    )
  )
)
