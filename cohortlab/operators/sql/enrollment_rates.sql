-- with: rates
SELECT * FROM rates
