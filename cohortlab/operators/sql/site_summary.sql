-- with: roster
SELECT s.study_id, s.site, count(*) AS n_subjects, count(*) FILTER (WHERE s.screened) AS n_screened, count(r.record_id) AS n_randomized,
  count(*) FILTER (WHERE r.status = 'Active') AS n_active,
  count(*) FILTER (WHERE r.status = 'Completed') AS n_completed,
  count(*) FILTER (WHERE r.status = 'Did Not Complete') AS n_not_completed,
  CASE WHEN count(r.record_id) > 0 THEN 100.0 * count(*) FILTER (WHERE r.status = 'Completed') / count(r.record_id) END AS pct_completed,
  min(r.start) AS first_start, max(r.start) AS last_start
FROM (
  SELECT study_id, record_id, bool_or(event = 'screening') AS screened,
    coalesce(max(site) FILTER (WHERE event = 'screening'), arg_min(site, event_ord) FILTER (WHERE site IS NOT NULL)) AS site
  FROM current GROUP BY study_id, record_id
) s LEFT JOIN roster r USING (study_id, record_id)
GROUP BY s.study_id, s.site
