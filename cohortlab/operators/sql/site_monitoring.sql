-- with: roster
, homes AS (
  SELECT study_id, record_id,
    coalesce(max(site) FILTER (WHERE event = 'screening'), arg_min(site, event_ord) FILTER (WHERE site IS NOT NULL)) AS site
  FROM current GROUP BY study_id, record_id
), cases AS (
  SELECT h.study_id, h.site, 'dropped' AS indicator, r.status = 'Did Not Complete' AS hit
  FROM roster r JOIN homes h ON h.study_id = r.study_id AND h.record_id = r.record_id
  UNION ALL
  SELECT study_id, site, 'no_score', v IS NULL
  FROM (SELECT study_id, site, unnest([quest1, quest2, self_report1, self_report2]) AS v
        FROM current WHERE event IN (SELECT event_name FROM event_schedule WHERE collects_scores))
  UNION ALL
  SELECT study_id, site, 'round_reading', v % 10 = 0 FROM (SELECT study_id, site, unnest([sbp, dbp]) AS v FROM current) WHERE v IS NOT NULL
  UNION ALL
  SELECT c.study_id, c.site, 'off_window', abs(date_diff('day', s.visit_date, c.visit_date) - e.planned_offset_days) > 3
  FROM current c JOIN event_schedule e ON e.event_name = c.event AND e.planned_offset_days IS NOT NULL
  JOIN current s ON s.study_id = c.study_id AND s.record_id = c.record_id AND s.event = 'screening'
  WHERE c.event <> 'screening' AND c.visit_date IS NOT NULL AND s.visit_date IS NOT NULL
), site AS (
  SELECT study_id, site, indicator, count(*) AS n, count(*) FILTER (WHERE hit) AS k
  FROM cases WHERE site IS NOT NULL GROUP BY study_id, site, indicator
), compared AS (
  SELECT a.study_id, a.site, a.indicator, a.n, a.k / a.n AS share, CAST(sum(b.n) AS BIGINT) AS n_others, sum(b.k) / sum(b.n) AS share_others,
    (a.k + sum(b.k)) / (a.n + sum(b.n)) AS p
  FROM site a JOIN site b ON b.study_id = a.study_id AND b.indicator = a.indicator AND b.site <> a.site
  GROUP BY a.study_id, a.site, a.indicator, a.n, a.k
)
SELECT study_id, site, indicator, n, share, n_others, share_others, z, coalesce(abs(z) > 3, false) AS flagged
FROM (SELECT *, CASE WHEN p > 0 AND p < 1 THEN (share - share_others) / sqrt(p * (1 - p) * (1 / n + 1 / n_others)) END AS z FROM compared)
