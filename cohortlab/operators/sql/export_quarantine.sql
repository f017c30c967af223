-- with: current
SELECT study_id, record_id, event, n_versions, CAST(n_rows AS BIGINT) AS n_rows FROM conflicts
