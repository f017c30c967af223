-- with: crosstab
SELECT * FROM crosstab
