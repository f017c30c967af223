-- with: current
SELECT * FROM current
