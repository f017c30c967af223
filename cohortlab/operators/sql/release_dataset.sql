-- with: frame
, banded AS (
  SELECT f.study_id, CAST(CASE WHEN age >= 90 THEN 90 ELSE floor(age / 10) * 10 END AS INTEGER) AS age_band, sex_label, race_eth,
    CAST(f."group" AS INTEGER) AS arm, r.status,
    CAST(CASE WHEN r.start IS NOT NULL THEN date_diff('day', r.start, coalesce(r."end", r.as_of)) END AS INTEGER) AS days_in,
    CAST(r.last_stage AS INTEGER) AS last_stage
  FROM frame f JOIN roster r USING (study_id, record_id)
),
hidden AS (
  SELECT * REPLACE (CASE WHEN count(*) OVER (PARTITION BY study_id, age_band, sex_label, race_eth) < 5 THEN 'Withheld' ELSE race_eth END AS race_eth)
  FROM banded
)
SELECT study_id, age_band, sex_label, race_eth, arm, status, days_in, last_stage FROM hidden
QUALIFY count(*) OVER (PARTITION BY study_id, age_band, sex_label, race_eth) >= 5
