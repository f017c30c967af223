-- with: rollup
SELECT study_id, coalesce(prescreened, false) AS prescreened, met_inclusion, scheduled, coalesce(screened, false) AS screened,
  eligible, consented, randomized, count(*) AS n
FROM rollup GROUP BY ALL
