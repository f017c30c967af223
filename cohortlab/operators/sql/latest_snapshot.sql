-- with: current
SELECT n.study_id, n.source_file, CAST(f.export_ts AS TIMESTAMP) AS export_ts, n.as_of,
  (SELECT count(*) FROM files x WHERE x.study_id = n.study_id) AS n_files,
  count(*) AS n_rows, count(DISTINCT r.record_id) AS n_subjects
FROM newest n JOIN files f USING (study_id, source_file) JOIN newest_rows r USING (study_id, source_file)
GROUP BY n.study_id, n.source_file, f.export_ts, n.as_of
