-- with: roster
, person AS (
  SELECT r.study_id, r.record_id, CAST(try_strptime(nullif(p.dob, ''), '%Y-%m-%d') AS DATE) AS dob, p.sex, p.race, s.height,
    r.start, coalesce(r."end", r.as_of) AS last
  FROM roster r
  JOIN current p ON p.study_id = r.study_id AND p.record_id = r.record_id AND p.event = 'prescreening'
  JOIN current s ON s.study_id = r.study_id AND s.record_id = r.record_id AND s.event = 'screening'
)
SELECT a.study_id AS study_a, a.record_id AS record_a, b.study_id AS study_b, b.record_id AS record_b, a.dob,
  CAST(date_diff('day', greatest(a.start, b.start), least(a.last, b.last)) + 1 AS INTEGER) AS overlap_days
FROM person a JOIN person b ON a.dob = b.dob AND a.sex = b.sex AND a.race = b.race AND a.study_id < b.study_id
WHERE abs(a.height - b.height) < 1.25 AND a.start <= a.last AND b.start <= b.last
  AND greatest(a.start, b.start) <= least(a.last, b.last)
