-- with: forecast
SELECT * FROM forecast
